-- The open carts once the whole log has arrived, in DuckDB SQL.
SELECT
    order_id,
    min(state_changed_on) + INTERVAL 330 MINUTE AS opened_at,
    max(state_changed_on) + INTERVAL 330 MINUTE AS last_touched_at,
    count(DISTINCT state_changed_on) AS touches
FROM order_status_logs
WHERE to_state = 0 AND channel IN (1, 4)
    AND order_id NOT IN (SELECT order_id FROM order_status_logs WHERE to_state <> 0)
GROUP BY order_id
