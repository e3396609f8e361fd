-- What the tables stored by day hold after both default loads, in DuckDB SQL.
WITH arrived AS (
    SELECT 'order_status_logs' AS table_name, order_id, state_changed_on AS moment, logged_at AS arrival
    FROM order_status_logs
    UNION ALL
    SELECT 'sync_services', order_id, updated_at, updated_at FROM sync_services
)
SELECT
    table_name,
    moment::DATE AS day,
    count(*) AS row_count,
    count(DISTINCT order_id) AS order_count,
    min(moment) AS first_at,
    max(moment) AS last_at,
    CASE WHEN max(arrival) < TIMESTAMP '2025-02-28' THEN 1 ELSE 2 END AS last_load
FROM arrived
GROUP BY 1, 2
