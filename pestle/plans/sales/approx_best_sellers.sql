-- Articles with at least one in 500 of the confirmed order lines, in DuckDB SQL.
WITH sold AS (
    SELECT variant_id
    FROM line_items
    WHERE variant_id IS NOT NULL AND order_id IN (SELECT order_id FROM order_status_logs WHERE to_state = 3)
)
SELECT s.variant_id, v.product_name, count(*) AS line_count
FROM sold s
LEFT JOIN product_variants v ON v.id = s.variant_id
GROUP BY s.variant_id, v.product_name
HAVING count(*) * 500 >= (SELECT count(*) FROM sold)
