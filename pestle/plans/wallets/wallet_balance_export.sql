-- Wallets that still hold points, in DuckDB SQL.
SELECT id AS user_id, wallet.earned_points, wallet.spent_points, wallet.available_points, wallet.updated_at
FROM app_users
WHERE wallet.available_points > 0
