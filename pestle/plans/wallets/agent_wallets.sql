-- Sales agents with their balances, in DuckDB SQL.
SELECT
    id AS user_id,
    wallet IS NOT NULL AS has_wallet,
    wallet.earned_points,
    wallet.spent_points,
    wallet.available_points,
    wallet.updated_at,
    coalesce(wallet.available_points, 0) > 0 AS has_balance
FROM app_users
WHERE contains(roles, 'agent')
