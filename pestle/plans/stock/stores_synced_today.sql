-- ERP store codes synced on 28 February 2025, in DuckDB SQL.
SELECT w.erp_code, max(w.code) AS dc_code, max(w.store_name) AS warehouse, max(s.last_synced_at) AS last_synced_date
FROM (FROM warehouse_variants WHERE last_synced_at >= DATE '2025-02-28') s
LEFT JOIN warehouses w ON w.id = s.warehouse_id
GROUP BY ALL
