-- One row per article with its four main properties, in DuckDB SQL.
WITH per_property AS (
    SELECT id, entry.property_id, max(entry.property_value) AS shown, count(DISTINCT entry.property_value) AS spellings
    FROM product_variants, unnest(properties) AS t(entry)
    WHERE entry.property_id IN (1184, 1190, 1351, 1352)
    GROUP BY ALL
)
SELECT
    v.id AS variant_id,
    v.sku,
    max(p.shown) FILTER (p.property_id = 1184) AS item_code,
    max(p.shown) FILTER (p.property_id = 1190) AS qty_per_pack,
    max(p.shown) FILTER (p.property_id = 1351) AS d_profile,
    max(p.shown) FILTER (p.property_id = 1352) AS acute_chronic,
    count(*) FILTER (p.spellings > 1) > 0 AS conflicting
FROM product_variants v
LEFT JOIN per_property p ON p.id = v.id
GROUP BY v.id, v.sku
