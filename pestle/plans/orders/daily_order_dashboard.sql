-- Daily figures per sales channel, in DuckDB SQL.
WITH confirmed AS (
    SELECT order_id, max(state_changed_on) AS at_utc, max(channel) AS channel, max(modified_by_id) AS confirmer_id
    FROM order_status_logs
    WHERE to_state = 3
    GROUP BY order_id
), placed AS (
    SELECT
        o.*,
        (c.at_utc + INTERVAL 330 MINUTE)::DATE AS day,
        CASE c.channel
            WHEN 1 THEN if(o.customer_id IS NULL, 'Mobile', 'Assisted App')
            WHEN 0 THEN if(contains(o.delivery_remarks, 'AGENTDESK'), 'Assisted',
                if(contains(confirmer.roles, 'ecom_desk'), 'Ecom_CC', 'Call Center'))
            ELSE 'Website' END AS channel2,
        row_number() OVER (PARTITION BY o.user_id ORDER BY c.at_utc, o.id) AS nth
    FROM confirmed c
    JOIN pharmacy_orders o ON o.id = c.order_id
    LEFT JOIN app_users confirmer ON confirmer.id = c.confirmer_id
), daily AS (
    SELECT
        day,
        channel2,
        count(*) AS order_count,
        count(DISTINCT user_id) AS buyers,
        count(user_id) FILTER (nth = 1) AS first_orders,
        count(*) FILTER (state = 6) AS delivered_count,
        count(*) FILTER (state = 7) AS cancelled_count,
        coalesce(sum(order_total_paise * 0.01), 0)::DECIMAL(18, 2) AS order_value
    FROM placed
    GROUP BY day, channel2
)
SELECT
    *,
    sum(order_value) OVER (PARTITION BY channel2, date_trunc('month', day) ORDER BY day)::DECIMAL(18, 2)
        AS month_to_date_value
FROM daily
