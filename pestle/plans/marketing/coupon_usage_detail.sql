-- Coupon uses in the home city in July 2024, in DuckDB SQL.
SELECT
    p.order_id,
    p.promo_name,
    p.promotion_id,
    p.coupon_code,
    p.starts_at,
    p.expires_at,
    l.state_changed_on + INTERVAL 330 MINUTE AS order_date,
    CASE l.channel WHEN 0 THEN 'Call Center' WHEN 1 THEN 'Mobile' ELSE 'Website' END AS channel,
    o.user_id,
    CASE o.state WHEN 0 THEN 'cart' WHEN 1 THEN 'pre_checkout' WHEN 2 THEN 'Checkout' WHEN 3 THEN 'order_received'
        WHEN 4 THEN 'shipped' WHEN 5 THEN 'out_for_delivery' WHEN 6 THEN 'Delivered' WHEN 7 THEN 'Cancelled'
        WHEN 14 THEN 'Return_completed' WHEN 17 THEN 'rescheduled' ELSE 'In-Progress' END AS status,
    (o.order_total_paise // 100)::DECIMAL(18, 2) AS order_value
FROM order_promotions p
JOIN pharmacy_orders o ON o.id = p.order_id AND o.city_id = 13
JOIN order_status_logs l ON l.order_id = p.order_id AND l.to_state = 3
WHERE l.state_changed_on > TIMESTAMP '2024-06-30 18:30:00' AND l.state_changed_on < TIMESTAMP '2024-07-31 18:30:00'
