-- Placed orders of the festival campaign, in DuckDB SQL.
WITH confirmations AS (
    FROM order_status_logs WHERE to_state = 3
)
SELECT
    p.order_id,
    p.promotion_id,
    p.promotion_total_paise,
    p.cash_back_total_paise,
    CASE o.state WHEN 6 THEN 'Delivered' WHEN 7 THEN 'Cancelled' WHEN 14 THEN 'Return_completed'
        ELSE 'In-Progress' END AS status,
    (o.order_total_paise * 0.01)::DECIMAL(18, 2) AS order_value,
    (SELECT max(c.channel) FROM confirmations c WHERE c.order_id = o.id) AS channel,
    (SELECT max(c.state_changed_on) FROM confirmations c WHERE c.order_id = o.id) + INTERVAL 330 MINUTE AS confirmed_on
FROM order_promotions p
JOIN pharmacy_orders o ON o.id = p.order_id
WHERE p.campaign = 'festival' AND o.state > 2
