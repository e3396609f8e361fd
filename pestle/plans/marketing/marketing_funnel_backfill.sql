-- The sign-up funnel of every month, in DuckDB SQL.
WITH sign_ups AS (
    SELECT
        *,
        date_trunc('month', created_at + INTERVAL 330 MINUTE)::DATE AS month,
        month - INTERVAL 330 MINUTE AS opens,
        month + INTERVAL 1 MONTH - INTERVAL 330 MINUTE AS closes
    FROM app_users
    WHERE registration_source IN (1, 4)
), cohort AS (
    SELECT
        id,
        month,
        registration_source AS code,
        len([p FOR p IN phones IF p.otp_requested_at > opens AND p.otp_requested_at < closes]) > 0 AS requested,
        len([p FOR p IN phones IF p.otp_verified_at > opens AND p.otp_verified_at < closes]) > 0 AS verified
    FROM sign_ups
    WHERE created_at > opens
)
SELECT
    c.month,
    if(c.code = 1, 'Mobile', 'Website') AS source,
    count(DISTINCT c.id) FILTER (c.requested) AS otp_requested,
    count(DISTINCT c.id) FILTER (c.verified) AS otp_verified,
    count(DISTINCT l.modified_by_id) FILTER (l.from_state = 0 AND l.to_state = 0) AS added_to_cart,
    count(DISTINCT l.modified_by_id) FILTER (l.to_state = 3) AS placed_order
FROM cohort c
LEFT JOIN pharmacy_orders o ON o.user_id = c.id
LEFT JOIN order_status_logs l ON l.order_id = o.id AND l.channel = c.code
GROUP BY c.month, c.code
