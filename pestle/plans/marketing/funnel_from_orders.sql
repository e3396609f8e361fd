-- The funnel of mobile sign-ups since March 2024, in DuckDB SQL.
WITH cohort AS (
    SELECT
        len([p FOR p IN u.phones IF p.otp_requested_at > TIMESTAMP '2024-02-29 18:30:00']) > 0 AS requested,
        len([p FOR p IN u.phones IF p.otp_verified_at > TIMESTAMP '2024-02-29 18:30:00']) > 0 AS verified,
        EXISTS (FROM pharmacy_orders WHERE user_id = u.id) AS shopped,
        EXISTS (FROM pharmacy_orders WHERE user_id = u.id AND state > 2) AS placed
    FROM app_users u
    WHERE u.registration_source = 1 AND u.created_at > TIMESTAMP '2024-02-29 18:30:00'
)
SELECT 'new_users' AS step, count(*) AS user_count FROM cohort WHERE requested
UNION ALL SELECT 'registered', count(*) FROM cohort WHERE verified
UNION ALL SELECT 'added_to_cart', count(*) FROM cohort WHERE shopped
UNION ALL SELECT 'order_placed', count(*) FROM cohort WHERE placed
