-- The depots' stock with ERP item codes, in DuckDB SQL.
WITH item_codes AS (
    SELECT id, entry.property_value AS item_code
    FROM product_variants, unnest(properties) AS t(entry)
    WHERE entry.property_id = 1184
)
SELECT 'SK-' || s.variant_id AS sku, w.code AS warehouse, s.available_quantity, c.item_code, s.last_synced_at
FROM warehouse_variants s
JOIN warehouses w ON w.id = s.warehouse_id AND w.code IN ('501', '502')
LEFT JOIN item_codes c ON c.id = s.variant_id
