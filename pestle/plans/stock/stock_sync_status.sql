-- The last stock sync per ERP store code, in DuckDB SQL.
SELECT
    w.erp_code,
    max(w.code) AS dc_code,
    max(w.store_name) AS warehouse,
    max(s.last_synced_at) AS last_synced_date,
    count(*) FILTER (s.last_synced_at >= DATE '2025-02-28') > 0 AS synced_today
FROM warehouse_variants s
LEFT JOIN warehouses w ON w.id = s.warehouse_id
GROUP BY w.erp_code
