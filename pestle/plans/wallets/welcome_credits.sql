-- Welcome credits of 1 to 19 December 2024, in DuckDB SQL.
SELECT t.id AS transaction_id, t.user_id, u.registration_source, u.wallet.earned_points, u.wallet.spent_points,
    u.wallet.available_points, t.created_at, t.transaction_type, t.points, t.summary
FROM wallet_transactions t
LEFT JOIN app_users u ON u.id = t.user_id AND u.wallet IS NOT NULL
WHERE contains(t.summary, 'Welcome Credit')
    AND t.created_at > TIMESTAMP '2024-11-30 18:30:00' AND t.created_at < TIMESTAMP '2024-12-19 18:30:00'
