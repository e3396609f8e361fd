-- Groups of accounts with shared phone numbers, by brute-force closure, in DuckDB SQL.
WITH RECURSIVE holders AS (
    SELECT DISTINCT id, phone.number
    FROM app_users, unnest(phones) AS t(phone)
    WHERE replace(phone.number, '0', '') <> ''
), reachable(user_id, other_id) AS (
    SELECT id, id FROM holders
    UNION
    SELECT r.user_id, far.id
    FROM reachable r
    JOIN holders near ON near.id = r.other_id
    JOIN holders far ON far.number = near.number
), promo_users AS (
    SELECT o.user_id
    FROM pharmacy_orders o
    JOIN order_promotions p ON p.order_id = o.id
    WHERE o.state = 6 AND p.campaign = 'first_order'
)
SELECT
    user_id,
    min(other_id) AS group_id,
    count(*) AS group_size,
    count(*) FILTER (other_id IN (FROM promo_users)) AS promo_accounts
FROM reachable
GROUP BY user_id
HAVING count(*) > 1
