-- Confirmed orders since December 2024 with their coupons, in DuckDB SQL.
WITH confirmed AS (
    SELECT order_id, max(state_changed_on) AS at_utc, max(channel) AS channel, max(modified_by_id) AS confirmer_id
    FROM order_status_logs
    WHERE to_state = 3 AND state_changed_on > TIMESTAMP '2024-11-30 18:30:00'
    GROUP BY order_id
), firsts AS (
    SELECT o.id AS order_id
    FROM pharmacy_orders o
    JOIN order_status_logs l ON l.order_id = o.id
    WHERE l.to_state = 3 AND l.state_changed_on > TIMESTAMP '2022-12-31 18:30:00'
    GROUP BY o.id, o.user_id
    QUALIFY row_number() OVER (PARTITION BY o.user_id ORDER BY max(l.state_changed_on), o.id) = 1
)
SELECT
    c.order_id,
    o.user_id AS created_by_id,
    CASE o.state WHEN 0 THEN 'cart' WHEN 1 THEN 'pre_checkout' WHEN 2 THEN 'Checkout' WHEN 6 THEN 'Delivered'
        WHEN 7 THEN 'Cancelled' WHEN 14 THEN 'Return_completed' ELSE 'In-Progress' END AS status,
    if(c.order_id IN (FROM firsts) AND buyer.created_at >= DATE '2024-02-28', '1st Order', 'Not First Order')
        AS new_flag,
    (o.order_total_paise * 0.01)::DECIMAL(18, 2) AS order_value,
    c.at_utc + INTERVAL 330 MINUTE AS confirmed_on,
    CASE c.channel
        WHEN 1 THEN if(o.customer_id IS NULL, 'Mobile', 'Assisted App')
        WHEN 0 THEN if(contains(o.delivery_remarks, 'AGENTDESK'), 'Assisted',
            if(contains(confirmer.roles, 'ecom_desk'), 'Ecom_CC', 'Call Center'))
        ELSE 'Website' END AS channel2,
    packer.code AS fulfillment_center,
    p.promotion_id,
    p.coupon_code,
    (p.promotion_total_paise // 100)::DECIMAL(18, 2) AS amount_discounted,
    (p.cash_back_total_paise // 100)::DECIMAL(18, 2) AS cashback
FROM confirmed c
LEFT JOIN pharmacy_orders o ON o.id = c.order_id
LEFT JOIN app_users buyer ON buyer.id = o.user_id
LEFT JOIN app_users confirmer ON confirmer.id = c.confirmer_id
LEFT JOIN warehouses packer ON packer.id = o.fulfillment_center_id
LEFT JOIN order_promotions p ON p.order_id = c.order_id
