-- The alerts once the whole log has arrived, in DuckDB SQL.
SELECT
    time_bucket(INTERVAL 15 MINUTE, l.state_changed_on) AS window_start,
    l.order_id,
    o.store_id,
    min(l.state_changed_on) FILTER (l.from_state = 2 AND l.to_state = 3) AS confirmed_at
FROM order_status_logs l
JOIN pharmacy_orders o ON o.id = l.order_id
GROUP BY ALL
HAVING confirmed_at IS NOT NULL AND count(*) FILTER (l.to_state = 7) = 0
