-- Phones of the sign-ups of 1 November 2024 who confirmed no order, in DuckDB SQL.
WITH confirmers AS (
    SELECT modified_by_id
    FROM order_status_logs
    WHERE to_state = 3 AND state_changed_on > TIMESTAMP '2024-10-31 18:31:00'
)
SELECT u.id AS user_id, phone.number
FROM app_users u, unnest(u.phones) AS t(phone)
WHERE u.created_at > TIMESTAMP '2024-10-31 18:31:00' AND u.created_at < TIMESTAMP '2024-11-01 18:31:00'
    AND u.registration_source IN (1, 4)
    AND u.id NOT IN (FROM confirmers)
