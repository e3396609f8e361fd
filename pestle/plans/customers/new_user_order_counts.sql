-- New users' orders in sequence, with counts and phone numbers, in DuckDB SQL.
WITH confirmations AS (
    SELECT order_id, state_changed_on + INTERVAL 330 MINUTE AS confirmed_on
    FROM order_status_logs
    WHERE to_state = 3
        AND state_changed_on >= TIMESTAMP '2024-01-31 18:30:00' AND state_changed_on < TIMESTAMP '2025-02-28 10:00:00'
), numbered AS (
    SELECT
        o.id AS ord_id,
        o.user_id,
        o.created_by_id,
        o.state,
        (o.order_total_paise * 0.01)::DECIMAL(18, 2) AS order_value,
        buyer.registration_source,
        buyer.created_at + INTERVAL 330 MINUTE AS registration_date,
        c.confirmed_on,
        row_number() OVER (PARTITION BY o.user_id ORDER BY c.confirmed_on NULLS LAST, o.id)::INT AS order_logs
    FROM pharmacy_orders o
    JOIN app_users creator ON creator.id = o.created_by_id
    JOIN app_users buyer ON buyer.id = o.user_id
    LEFT JOIN confirmations c ON c.order_id = o.id
    WHERE o.created_at > TIMESTAMP '2024-01-31 18:30:00' AND o.state > 2 AND o.city_id = 13
        AND creator.created_at > TIMESTAMP '2024-01-31 18:30:00'
        AND buyer.created_at > DATE '2024-01-31' AND buyer.registration_source IN (0, 1, 4)
)
SELECT
    n.*,
    (SELECT sum(order_logs)::BIGINT FROM numbered WHERE user_id = n.user_id) AS order_logs_sum,
    p.number,
    (SELECT max(order_logs) FROM numbered WHERE created_by_id = n.created_by_id) AS order_count
FROM numbered n
LEFT JOIN (SELECT id, phone.number FROM app_users, unnest(phones) AS t(phone)) p ON p.id = n.user_id
