-- Returning buyers per first-order month, in DuckDB SQL.
WITH placed AS (
    SELECT
        o.user_id,
        o.order_total_paise,
        date_trunc('month', max(l.state_changed_on) + INTERVAL 330 MINUTE)::DATE AS month
    FROM pharmacy_orders o
    JOIN order_status_logs l ON l.order_id = o.id AND l.to_state = 3
    WHERE o.user_id IS NOT NULL
    GROUP BY o.id, o.user_id, o.order_total_paise
), members AS (
    SELECT user_id, min(month) AS cohort_month FROM placed GROUP BY user_id
), sizes AS (
    SELECT cohort_month, count(*) AS cohort_size FROM members GROUP BY cohort_month
)
SELECT
    cohort_month,
    date_diff('month', cohort_month, month)::INT AS months_since,
    count(DISTINCT user_id) AS buyers,
    count(*) AS order_count,
    coalesce(sum(order_total_paise * 0.01), 0)::DECIMAL(18, 2) AS order_value,
    count(DISTINCT user_id) / cohort_size AS retention
FROM placed
JOIN members USING (user_id)
JOIN sizes USING (cohort_month)
GROUP BY cohort_month, month, cohort_size
