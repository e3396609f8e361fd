-- The measures by which customer_clusters groups the buyers, in DuckDB SQL.
SELECT
    user_id,
    (DATE '2025-02-28' - max(confirmed_at)::DATE)::INT AS recency_days,
    count(*) AS order_count,
    coalesce(sum(order_total_paise * 0.01), 0)::DECIMAL(18, 2) AS order_value
FROM pharmacy_orders
JOIN (
    SELECT order_id AS id, max(state_changed_on) AS confirmed_at
    FROM order_status_logs
    WHERE to_state = 3 AND state_changed_on > '2023-12-31 18:31'
    GROUP BY order_id
) USING (id)
WHERE user_id IS NOT NULL
GROUP BY user_id
