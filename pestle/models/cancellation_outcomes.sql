-- The orders that cancellation_risk_model scores, with what really happened, in DuckDB SQL.
SELECT order_id, min(state_changed_on) FILTER (to_state = 3) AS confirmed_at, bool_or(to_state = 7) AS cancelled
FROM order_status_logs
WHERE order_id IN (SELECT id FROM pharmacy_orders)
GROUP BY order_id
HAVING confirmed_at >= '2024-11-30 18:30'
