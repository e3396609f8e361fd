-- The item sales table once the whole log has arrived, in DuckDB SQL.
SELECT
    o.id AS ord_id,
    e.state_changed_on + INTERVAL 330 MINUTE AS confirmed_on,
    i.variant_id,
    v.product_name,
    v.category,
    i.quantity,
    (i.total_paise * 0.01)::DECIMAL(18, 2) AS total_price,
    (i.discount_amount_paise * 0.01)::DECIMAL(18, 2) AS discount
FROM (SELECT DISTINCT order_id, state_changed_on FROM order_status_logs WHERE to_state = 3) e
JOIN pharmacy_orders o ON o.id = e.order_id AND o.city_id = 13
JOIN line_items i ON i.order_id = o.id
LEFT JOIN product_variants v ON v.id = i.variant_id
