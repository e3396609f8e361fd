-- The sign-up funnel of December 2024, in DuckDB SQL.
WITH bounds AS (
    SELECT TIMESTAMP '2024-11-30 18:30:00' AS opens, TIMESTAMP '2024-12-31 18:30:00' AS closes
), cohort AS (
    SELECT
        id,
        registration_source AS code,
        len([p FOR p IN phones IF p.otp_requested_at > opens AND p.otp_requested_at < closes]) > 0 AS requested,
        len([p FOR p IN phones IF p.otp_verified_at > opens AND p.otp_verified_at < closes]) > 0 AS verified
    FROM app_users
    JOIN bounds ON created_at > opens AND created_at < closes
), actions AS (
    SELECT c.code, l.*
    FROM cohort c
    JOIN pharmacy_orders o ON o.user_id = c.id
    JOIN order_status_logs l ON l.order_id = o.id AND l.channel = c.code
)
SELECT
    s.name || unnest(['_OTP_requested', '_OTP_Verified', '_Added_to_Cart', '_Placed_Order']) AS step,
    unnest([
        (SELECT count(*) FROM cohort WHERE code = s.code AND requested),
        (SELECT count(*) FROM cohort WHERE code = s.code AND verified),
        (SELECT count(DISTINCT modified_by_id) FROM actions WHERE code = s.code AND from_state = 0 AND to_state = 0),
        (SELECT count(DISTINCT modified_by_id) FROM actions WHERE code = s.code AND to_state = 3)
    ]) AS user_count
FROM (VALUES (1, 'Mobile'), (4, 'Website')) AS s(code, name)
