-- Cancelled orders per month and reason, in DuckDB SQL.
WITH cancellations AS (
    SELECT DISTINCT ON (order_id) *
    FROM order_status_logs
    WHERE to_state = 7
    ORDER BY state_changed_on DESC, reason DESC NULLS LAST
)
SELECT
    date_trunc('month', c.state_changed_on + INTERVAL 330 MINUTE)::DATE AS month,
    lower(trim(c.reason, ' ')) AS reason,
    count(*) AS order_count,
    count(*) FILTER (EXISTS (
        FROM order_status_logs s
        WHERE s.order_id = c.order_id AND s.to_state = 4 AND s.state_changed_on <= c.state_changed_on
    )) AS after_shipping,
    coalesce(sum(o.order_total_paise * 0.01), 0)::DECIMAL(18, 2) AS order_value
FROM cancellations c
LEFT JOIN pharmacy_orders o ON o.id = c.order_id
GROUP BY 1, 2
