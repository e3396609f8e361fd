-- Bounced quantities of confirmed orders once both tables have arrived, in DuckDB SQL.
WITH confirmed AS (
    SELECT order_id, min(state_changed_on) + INTERVAL 330 MINUTE AS confirmed_on
    FROM order_status_logs
    WHERE to_state = 3
    GROUP BY order_id
)
SELECT order_id, variant_id, warehouse_id, count(*) AS bounces, sum(deficit_quantity)::BIGINT AS deficit_quantity,
    confirmed_on
FROM order_deficit_logs
JOIN confirmed USING (order_id)
GROUP BY ALL
