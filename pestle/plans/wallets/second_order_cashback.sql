-- Users who are owed their second-order cashback, in DuckDB SQL.
WITH paid AS (
    SELECT u.id
    FROM app_users u
    JOIN wallet_transactions t ON t.user_id = u.id
    WHERE u.wallet IS NOT NULL AND regexp_matches(t.summary, '2nd [oO]rder [cC]ashback')
)
SELECT o.user_id, count(*) AS count_orders
FROM pharmacy_orders o
JOIN order_status_logs delivery ON delivery.order_id = o.id AND delivery.to_state = 6
ANTI JOIN paid ON paid.id = o.user_id
WHERE o.user_id IS NOT NULL
GROUP BY o.user_id
HAVING count(*) >= 2 AND bool_or(o.id IN (SELECT order_id FROM order_promotions WHERE campaign = 'first_order'))
