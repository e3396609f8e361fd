-- Stores that have not synced on 28 February 2025, in DuckDB SQL.
SELECT id AS warehouse_id, code, store_name
FROM warehouses
WHERE must_sync AND id NOT IN (
    SELECT max(s.warehouse_id)
    FROM warehouse_variants s
    LEFT JOIN warehouses w ON w.id = s.warehouse_id
    WHERE s.last_synced_at >= DATE '2025-02-28'
    GROUP BY w.erp_code
)
