-- Buyer grades since 2024, in DuckDB SQL.
WITH months AS (
    SELECT o.user_id, count(o.id) AS placed, sum(o.order_total_paise) AS paise, avg(o.order_total_paise) AS mean_paise
    FROM (FROM order_status_logs WHERE to_state = 3 AND state_changed_on > TIMESTAMP '2023-12-31 18:31:00') l
    LEFT JOIN pharmacy_orders o ON o.id = l.order_id
    GROUP BY o.user_id, year(l.state_changed_on), month(l.state_changed_on)
)
SELECT
    user_id,
    sum(placed) / count(*) AS avg_monthly_orders,
    sum(placed)::BIGINT AS total_orders,
    count(*) AS active_months,
    favg(mean_paise) / 100 AS avg_ticket_size,
    (sum(paise)::BIGINT * 0.01)::DECIMAL(18, 2) AS customer_yearly_value,
    CASE WHEN coalesce(avg_ticket_size, 0) <= 500 OR total_orders < active_months OR active_months < 3 THEN 'Others'
        WHEN active_months < 5 THEN 'Silver' WHEN active_months < 7 THEN 'Gold' WHEN active_months < 10 THEN 'Diamond'
        ELSE 'Platinum' END AS user_category
FROM months
GROUP BY user_id
