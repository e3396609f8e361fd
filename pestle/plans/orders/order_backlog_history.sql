-- Open orders per local day, store and state, in DuckDB SQL. Every order is looked at on every day.
WITH changes AS (
    SELECT DISTINCT ON (order_id, day) order_id, (state_changed_on + INTERVAL 330 MINUTE)::DATE AS day, to_state
    FROM order_status_logs
    ORDER BY state_changed_on DESC, to_state DESC
), order_days AS (
    SELECT order_id, unnest(generate_series(first_day, DATE '2025-02-27', INTERVAL 1 DAY))::DATE AS day
    FROM (
        SELECT order_id, min(state_changed_on + INTERVAL 330 MINUTE)::DATE AS first_day
        FROM order_status_logs
        WHERE to_state = 3
        GROUP BY 1
    )
)
SELECT
    d.day,
    o.store_id,
    c.to_state AS state,
    count(*) AS open_orders,
    coalesce(sum(o.order_total_paise * 0.01), 0)::DECIMAL(18, 2) AS open_value
FROM order_days d
ASOF JOIN changes c ON c.order_id = d.order_id AND d.day >= c.day
LEFT JOIN pharmacy_orders o ON o.id = d.order_id
WHERE c.to_state NOT IN (6, 7, 14)
GROUP BY 1, 2, 3
