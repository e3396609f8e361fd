-- Raw item code and pack size entries, in DuckDB SQL.
SELECT id AS variant_id, entry.property_id, entry.property_value
FROM product_variants, unnest(properties) AS t(entry)
WHERE entry.property_id IN (1184, 1190)
