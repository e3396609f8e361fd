-- Uncancelled orders of the last quarter of an hour, in DuckDB SQL.
SELECT l.order_id, o.store_id
FROM order_status_logs l
JOIN pharmacy_orders o ON o.id = l.order_id
ANTI JOIN (FROM order_status_logs WHERE to_state = 7) cancellation ON cancellation.order_id = l.order_id
WHERE l.from_state = 2 AND l.to_state = 3 AND l.state_changed_on > TIMESTAMP '2025-02-28 09:45:00'
