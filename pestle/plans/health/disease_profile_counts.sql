-- Disease profiles ranked by their home-city order lines, in DuckDB SQL.
SELECT
    entry.property_value AS disease_profile,
    count(o.user_id) AS line_count,
    rank() OVER (ORDER BY count(o.user_id) DESC)::INT AS profile_rank
FROM pharmacy_orders o
JOIN line_items i ON i.order_id = o.id
JOIN product_variants v ON v.id = i.variant_id, unnest(v.properties) AS t(entry)
WHERE o.city_id = 13 AND entry.property_id = 1351
GROUP BY entry.property_value
