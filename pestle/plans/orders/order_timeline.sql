-- One row per order with its milestones, in DuckDB SQL.
WITH timeline AS (
    SELECT
        order_id,
        max(at_local) FILTER (to_state = 3) AS confirmed_on,
        max(at_local) FILTER (to_state = 4) AS shipped,
        max(at_local) FILTER (to_state = 5) AS out_for_delivery,
        max(at_local) FILTER (to_state = 6) AS delivered_date,
        max(at_local) FILTER (to_state = 7) AS cancelled_date,
        first(reason ORDER BY at_local DESC, reason DESC NULLS LAST) FILTER (to_state = 7) AS reason,
        first(to_state ORDER BY at_local DESC, to_state DESC) AS last_state
    FROM (SELECT *, state_changed_on + INTERVAL 330 MINUTE AS at_local FROM order_status_logs)
    GROUP BY order_id
), answers AS (
    SELECT id, [entry.action FOR entry IN assignments IF entry.created_at IS NOT NULL] AS actions FROM pharmacy_orders
)
SELECT
    t.*,
    CASE WHEN list_contains(actions, 'time_out') THEN 'timeout' WHEN list_contains(actions, 'reject') THEN 'rejected'
        WHEN list_contains(actions, 'accept') THEN 'accepted' ELSE 'pending' END AS order_action
FROM timeline t
LEFT JOIN answers a ON a.id = t.order_id
