-- Punctuality per fulfilment centre and month, in DuckDB SQL.
WITH deliveries AS (
    SELECT
        order_id,
        max(state_changed_on) FILTER (to_state = 3) + INTERVAL 330 MINUTE AS confirmed,
        max(state_changed_on) FILTER (to_state = 6) + INTERVAL 330 MINUTE AS delivered
    FROM order_status_logs
    GROUP BY order_id
), flagged AS (
    SELECT
        o.fulfillment_center_id,
        date_trunc('month', d.confirmed)::DATE AS month,
        d.delivered,
        [
            CASE WHEN regexp_full_match(piece, ' *([01]?[0-9]|2[0-3])(:[0-5][0-9])? *')
                THEN o.slot_date + try_strptime(trim(piece), ['%H:%M', '%H'])::TIME END
            FOR piece IN string_split(o.slot_description, '-')
        ] AS bounds,
        CASE WHEN d.delivered IS NULL THEN 'never' WHEN d.delivered < bounds[1] THEN 'early'
            WHEN d.delivered > bounds[2] THEN 'late' ELSE 'in time' END AS verdict
    FROM deliveries d
    JOIN pharmacy_orders o ON o.id = d.order_id
    WHERE d.confirmed IS NOT NULL
)
SELECT
    fulfillment_center_id,
    month,
    count(*) AS order_count,
    count(*) FILTER (verdict = 'never') AS undelivered,
    count(*) FILTER (verdict = 'early') AS early,
    count(*) FILTER (verdict = 'late') AS delayed,
    count(*) FILTER (verdict = 'in time') AS between_slot,
    avg(date_diff('microsecond', bounds[2], delivered)) FILTER (verdict = 'late') / 60e6 AS avg_delay_minutes
FROM flagged
GROUP BY fulfillment_center_id, month
