-- Abandoned carts of February 2025 with the buyer's phones, in DuckDB SQL.
WITH all_phones AS (
    SELECT id AS user_id, phone.number, phone.otp_verified_at FROM app_users, unnest(phones) AS t(phone)
)
SELECT
    cart.id AS order_id,
    cart.created_at + INTERVAL 330 MINUTE AS cart_created_at,
    (cart.order_total_paise // 100)::DECIMAL(18, 2) AS cart_value,
    buyer.name,
    p.number,
    p.otp_verified_at + INTERVAL 330 MINUTE AS cust_registered_date,
    day(cart.created_at)::INT AS day
FROM pharmacy_orders cart
JOIN order_status_logs edit ON edit.order_id = cart.id AND edit.to_state = 0 AND edit.channel IN (1, 4)
LEFT JOIN app_users buyer ON buyer.id = cart.user_id
LEFT JOIN all_phones p ON p.user_id = cart.user_id
WHERE cart.state = 0 AND cart.city_id = 13 AND date_trunc('month', cart.created_at) = DATE '2025-02-01'
