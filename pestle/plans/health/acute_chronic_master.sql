-- Home-city buyers marked as chronic or acute, in DuckDB SQL.
SELECT o.user_id, max(entry.property_value) AS acute_chronic
FROM pharmacy_orders o
JOIN line_items i ON i.order_id = o.id
JOIN product_variants v ON v.id = i.variant_id, unnest(v.properties) AS t(entry)
WHERE o.city_id = 13 AND entry.property_id = 1352 AND entry.property_value IN ('Acute', 'Chronic')
    AND o.id IN (
        SELECT order_id
        FROM order_status_logs
        WHERE to_state = 3 AND state_changed_on >= TIMESTAMP '2015-12-31 18:30:00'
    )
GROUP BY o.user_id
