-- The exact counts that approx_active_buyers estimates, in DuckDB SQL.
WITH purchases AS (
    SELECT
        strftime(l.state_changed_on + INTERVAL 330 MINUTE, '%Y-%m') AS month,
        CASE l.channel WHEN 0 THEN 'Call Center' WHEN 1 THEN 'Mobile' ELSE 'Website' END AS channel,
        o.user_id
    FROM order_status_logs l JOIN pharmacy_orders o ON o.id = l.order_id
    WHERE l.to_state = 3 AND o.user_id IS NOT NULL
)
SELECT
    coalesce(month, 'All') AS month,
    coalesce(channel, 'All') AS channel_name,
    count(*) AS confirmations,
    count(DISTINCT user_id) AS buyers
FROM purchases
GROUP BY CUBE (month, channel)
