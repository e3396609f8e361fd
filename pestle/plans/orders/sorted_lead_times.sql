-- Each centre's lead times in hours, whose quantiles approx_delivery_percentiles estimates, in DuckDB SQL.
WITH leads AS (
    SELECT
        o.fulfillment_center_id,
        epoch(max(state_changed_on) FILTER (to_state = 6) - max(state_changed_on) FILTER (to_state = 3)) AS seconds
    FROM order_status_logs l JOIN pharmacy_orders o ON o.id = l.order_id
    GROUP BY o.id, o.fulfillment_center_id
)
SELECT fulfillment_center_id, list(seconds / 3600 ORDER BY seconds) FROM leads WHERE seconds >= 0 GROUP BY ALL
