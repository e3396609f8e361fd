-- Wallets of users of a first-order promotion, in DuckDB SQL.
SELECT DISTINCT u.id AS user_id, u.wallet.earned_points, u.wallet.spent_points, u.wallet.available_points,
    u.wallet.updated_at
FROM app_users u
JOIN pharmacy_orders o ON o.user_id = u.id
JOIN order_promotions p ON p.order_id = o.id
WHERE u.wallet IS NOT NULL AND p.campaign = 'first_order'
