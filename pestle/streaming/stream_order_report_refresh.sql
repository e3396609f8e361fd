-- The table of February 2025's confirmed orders once the whole log has arrived, in DuckDB SQL.
WITH timeline AS (
    SELECT
        order_id,
        max(at_local) FILTER (to_state = 3 AND at_local > DATE '2025-02-01') AS confirmed_on,
        max(channel) FILTER (to_state = 3 AND at_local > DATE '2025-02-01') AS channel,
        max(at_local) FILTER (to_state = 4) AS shipped,
        max(at_local) FILTER (to_state = 5) AS out_for_delivery,
        max(at_local) FILTER (to_state = 6) AS delivered_date,
        max(at_local) FILTER (to_state = 7) AS cancelled_date
    FROM (SELECT *, state_changed_on + INTERVAL 330 MINUTE AS at_local FROM order_status_logs)
    GROUP BY order_id
), slotted AS (
    SELECT *, [
        CASE WHEN regexp_full_match(piece, ' *([01]?[0-9]|2[0-3])(:[0-5][0-9])? *')
            THEN slot_date + try_strptime(trim(piece), ['%H:%M', '%H'])::TIME END
        FOR piece IN string_split(slot_description, '-')
    ] AS bounds
    FROM pharmacy_orders
)
SELECT
    t.order_id,
    o.user_id AS created_by_id,
    (o.order_total_paise * 0.01)::DECIMAL(18, 2) AS order_value,
    CASE t.channel WHEN 0 THEN 'Call Center' WHEN 1 THEN 'Mobile' ELSE 'Website' END AS channel_name,
    t.confirmed_on,
    t.shipped,
    t.out_for_delivery,
    t.delivered_date,
    t.cancelled_date,
    CASE WHEN t.delivered_date IS NULL THEN 'Undelivered' WHEN t.delivered_date < o.bounds[1] THEN 'Early'
        WHEN t.delivered_date > o.bounds[2] THEN 'Delay' ELSE 'Between Slot' END AS delivery_flag
FROM timeline t
LEFT JOIN slotted o ON o.id = t.order_id
WHERE t.confirmed_on IS NOT NULL
