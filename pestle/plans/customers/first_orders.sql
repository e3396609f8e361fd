-- Recent first orders of users who registered in the last twelve months, in DuckDB SQL.
WITH firsts AS (
    SELECT
        o.user_id,
        o.id AS order_id,
        u.created_at AS registered_at,
        max(l.state_changed_on) + INTERVAL 330 MINUTE AS confirmed_on,
        max(l.channel) AS channel,
        max(l.modified_by_id) AS modified_by
    FROM app_users u
    JOIN pharmacy_orders o ON o.user_id = u.id
    JOIN order_status_logs l ON l.order_id = o.id
    WHERE l.to_state = 3 AND l.state_changed_on > TIMESTAMP '2022-12-31 18:30:00'
    GROUP BY o.user_id, o.id, u.created_at
    QUALIFY row_number() OVER (PARTITION BY o.user_id ORDER BY confirmed_on, o.id) = 1
)
SELECT *, registered_at >= DATE '2024-12-28' AS registered_recently
FROM firsts
WHERE registered_at >= DATE '2024-02-28' AND confirmed_on >= TIMESTAMP '2024-11-30 18:30:00'
