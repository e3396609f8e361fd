-- Confirmed orders per local month with their latest milestones, in DuckDB SQL.
WITH local_log AS (
    SELECT order_id, to_state, state_changed_on + INTERVAL 330 MINUTE AS moment FROM order_status_logs
), confirmed AS (
    SELECT date_trunc('month', moment - INTERVAL 1 MICROSECOND)::DATE AS month, order_id, max(moment) AS confirmed_on
    FROM local_log
    WHERE to_state = 3
    GROUP BY 1, 2
)
SELECT
    c.month,
    c.order_id,
    c.month = max(c.month) OVER () AS is_current,
    o.user_id AS created_by_id,
    (o.order_total_paise * 0.01)::DECIMAL(18, 2) AS order_value,
    c.confirmed_on,
    (SELECT max(moment) FROM local_log l WHERE l.order_id = c.order_id AND to_state = 4) AS shipped,
    (SELECT max(moment) FROM local_log l WHERE l.order_id = c.order_id AND to_state = 6) AS delivered_date,
    (SELECT max(moment) FROM local_log l WHERE l.order_id = c.order_id AND to_state = 7) AS cancelled_date
FROM confirmed c
LEFT JOIN pharmacy_orders o ON o.id = c.order_id
