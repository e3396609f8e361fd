-- Orders with a first-order promotion, dated if confirmed in July 2024, in DuckDB SQL.
WITH july AS (
    SELECT order_id, state_changed_on + INTERVAL 330 MINUTE AS confirmed_on
    FROM order_status_logs
    WHERE to_state = 3 AND confirmed_on > DATE '2024-07-01' AND confirmed_on < DATE '2024-08-01'
)
SELECT
    p.order_id,
    p.promotion_id,
    o.state,
    CASE o.state WHEN 0 THEN 'cart' WHEN 1 THEN 'pre_checkout' WHEN 2 THEN 'Checkout' WHEN 3 THEN 'order_received'
        WHEN 4 THEN 'shipped' WHEN 5 THEN 'out_for_delivery' WHEN 6 THEN 'Delivered' WHEN 7 THEN 'Cancelled'
        WHEN 14 THEN 'Return_completed' WHEN 17 THEN 'rescheduled' ELSE 'In-Progress' END AS status,
    july.confirmed_on
FROM order_promotions p
JOIN pharmacy_orders o ON o.id = p.order_id
LEFT JOIN july ON july.order_id = p.order_id
WHERE p.campaign = 'first_order'
