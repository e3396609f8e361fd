-- Counts of the faults in an extract, in DuckDB SQL.
WITH logged_states AS (
    SELECT DISTINCT ON (order_id) order_id, to_state
    FROM order_status_logs
    ORDER BY order_id, state_changed_on DESC, to_state DESC
)
SELECT
    'log_without_order' AS check_name,
    count(*) AS checked,
    count(*) FILTER (order_id NOT IN (SELECT id FROM pharmacy_orders)) AS failed
FROM order_status_logs
UNION ALL
SELECT 'log_repeated', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_status_logs))
FROM order_status_logs
UNION ALL
SELECT 'confirmation_without_user', count(*), count(*) - count(modified_by_id)
FROM order_status_logs
WHERE to_state = 3
UNION ALL
SELECT 'order_without_buyer', count(*), count(*) - count(u.id)
FROM pharmacy_orders o
LEFT JOIN app_users u ON u.id = o.user_id
UNION ALL
SELECT 'state_behind_log', count(*), count(*) FILTER (o.state IS DISTINCT FROM s.to_state)
FROM pharmacy_orders o
JOIN logged_states s ON s.order_id = o.id
UNION ALL
SELECT
    'slot_unreadable',
    count(*),
    count(*) FILTER (NOT regexp_matches(slot_description || '-', '^( *([01]?[0-9]|2[0-3])(:[0-5][0-9])? *-){2}'))
FROM pharmacy_orders
WHERE slot_date IS NOT NULL AND slot_description IS NOT NULL
UNION ALL
SELECT 'line_without_variant', count(*), count(*) - count(v.id)
FROM line_items i
LEFT JOIN product_variants v ON v.id = i.variant_id
