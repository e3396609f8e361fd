-- Orders that fill several rows of the order report with coupons, in DuckDB SQL.
WITH logged AS (
    SELECT
        order_id,
        count(*) FILTER (to_state = 4) AS shipped_rows,
        count(*) FILTER (to_state = 5) AS out_rows,
        count(*) FILTER (to_state = 6) AS delivered_rows,
        count(*) FILTER (to_state = 7) AS cancelled_rows
    FROM order_status_logs
    GROUP BY order_id
    HAVING bool_or(to_state = 3 AND state_changed_on > TIMESTAMP '2024-11-30 18:30:00')
), counted AS (
    SELECT
        l.*,
        (SELECT count(*) FROM invoices WHERE order_id = l.order_id) AS invoice_rows,
        coalesce(len([p FOR p IN u.phones IF p.deleted_at IS NULL]), 0) AS phone_rows,
        (SELECT count(*) FROM order_promotions WHERE order_id = l.order_id) AS promotion_rows,
        greatest(len([a FOR a IN o.assignments IF a.action = 'time_out']), 1)
            * greatest(len([a FOR a IN o.assignments IF a.action = 'accept']), 1)
            * greatest(len([a FOR a IN o.assignments IF a.action = 'reject']), 1) AS assignment_factor,
        o.order_total_paise
    FROM logged l
    LEFT JOIN pharmacy_orders o ON o.id = l.order_id
    LEFT JOIN app_users u ON u.id = o.user_id
)
SELECT
    * EXCLUDE (order_total_paise),
    greatest(shipped_rows, 1) * greatest(out_rows, 1) * greatest(delivered_rows, 1) * greatest(cancelled_rows, 1)
        * greatest(invoice_rows, 1) * greatest(phone_rows, 1) * greatest(promotion_rows, 1) * assignment_factor
        AS report_rows,
    (order_total_paise * (report_rows - 1) * 0.01)::DECIMAL(18, 2) AS overstated_value
FROM counted
WHERE report_rows > 1
