-- The stores' answers per store and month, in DuckDB SQL.
WITH confirmed AS (
    SELECT order_id, date_trunc('month', max(state_changed_on) + INTERVAL 330 MINUTE)::DATE AS month
    FROM order_status_logs
    WHERE to_state = 3
    GROUP BY order_id
), answered AS (
    SELECT id, max(list_position(['accept', 'reject', 'time_out'], entry.action)) AS worst
    FROM pharmacy_orders, unnest(assignments) AS t(entry)
    WHERE entry.created_at IS NOT NULL
    GROUP BY id
)
SELECT
    o.store_id,
    c.month,
    count(*) AS order_count,
    count(*) FILTER (a.worst = 1) AS accepted,
    count(*) FILTER (a.worst = 2) AS rejected,
    count(*) FILTER (a.worst = 3) AS timeout,
    count(*) FILTER (a.worst IS NULL) AS pending,
    accepted / nullif(count(a.worst), 0) AS acceptance_rate
FROM confirmed c
JOIN pharmacy_orders o ON o.id = c.order_id
LEFT JOIN answered a ON a.id = o.id
GROUP BY o.store_id, c.month
