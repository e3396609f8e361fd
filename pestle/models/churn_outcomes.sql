-- The buyers that churn_risk_model scores, with what really happened, in DuckDB SQL.
SELECT
    o.user_id,
    max(state_changed_on) FILTER (state_changed_on < '2024-08-31 18:30') AS last_purchase_at,
    NOT bool_or(state_changed_on >= '2024-08-31 18:30' AND state_changed_on < '2025-02-27 18:30') AS churned
FROM order_status_logs l JOIN pharmacy_orders o ON o.id = l.order_id
WHERE l.to_state = 3 AND o.user_id IS NOT NULL
GROUP BY o.user_id
HAVING last_purchase_at IS NOT NULL
