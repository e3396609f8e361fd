-- Buyers who ordered before 2024 and not since, in DuckDB SQL.
WITH churned AS (
    SELECT o.user_id
    FROM (FROM order_status_logs WHERE to_state = 3 AND channel IN (0, 1, 4)) l
    LEFT JOIN pharmacy_orders o ON o.id = l.order_id
    GROUP BY o.user_id
    HAVING min(l.state_changed_on) < TIMESTAMP '2023-12-31 18:30:00'
        AND max(l.state_changed_on) <= TIMESTAMP '2023-12-31 18:30:00'
), live_phones AS (
    SELECT id AS user_id, phone.number FROM app_users, unnest(phones) AS t(phone) WHERE phone.deleted_at IS NULL
)
SELECT c.user_id, u.name, u.email, p.number
FROM churned c
LEFT JOIN app_users u ON u.id = c.user_id
LEFT JOIN live_phones p ON p.user_id = c.user_id
