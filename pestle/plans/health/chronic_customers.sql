-- Reachable users with a chronic medicine in any order or cart, in DuckDB SQL.
SELECT DISTINCT u.id AS user_id, entry.property_value
FROM app_users u
JOIN pharmacy_orders o ON o.user_id = u.id
JOIN line_items i ON i.order_id = o.id
JOIN product_variants v ON v.id = i.variant_id, unnest(v.properties) AS t(entry)
WHERE len(u.phones) > 0 AND entry.property_id = 1352 AND entry.property_value = 'Chronic'
