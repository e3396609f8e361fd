-- Counts and values by channel and outcome for 1 to 27 May 2024, in DuckDB SQL.
WITH placed AS (
    SELECT
        CASE l.channel
            WHEN 0 THEN if(contains(translate(o.delivery_remarks, 'AGENTDSK', 'agentdsk'), 'agentdesk'),
                'Assisted CC', 'Call Center')
            WHEN 1 THEN if(u.is_agent, 'Assisted App', 'Mobile')
            WHEN 4 THEN 'Website'
            ELSE 'Other' END AS agg_channel,
        o.state,
        coalesce(o.order_total_paise // 100, 0) AS rupees
    FROM order_status_logs l
    JOIN pharmacy_orders o ON o.id = l.order_id
    JOIN app_users u ON u.id = o.user_id
    WHERE l.to_state = 3 AND o.state >= 3 AND o.city_id = 13
        AND l.state_changed_on BETWEEN TIMESTAMP '2024-04-30 18:30:00' AND TIMESTAMP '2024-05-27 18:30:00'
)
SELECT
    agg_channel,
    sum(if(state = 7, rupees, 0))::DECIMAL(18, 2) AS cancel_value,
    count(*) FILTER (state = 7) AS cancel_count,
    sum(if(state = 6, rupees, 0))::DECIMAL(18, 2) AS delivered_value,
    count(*) FILTER (state = 6) AS delivered_count,
    sum(if(state = 14, rupees, 0))::DECIMAL(18, 2) AS rto_value,
    count(*) FILTER (state = 14) AS rto_count,
    sum(if(state NOT IN (6, 7, 14), rupees, 0))::DECIMAL(18, 2) AS in_progress_value,
    count(*) FILTER (state NOT IN (6, 7, 14)) AS in_progress_count,
    sum(rupees)::DECIMAL(18, 2) AS order_val,
    count(*) AS order_count,
    delivered_count / order_count AS delivery_percent,
    cancel_count / order_count AS cancel_percent,
    in_progress_count / order_count AS in_progress_percent
FROM placed
GROUP BY agg_channel
