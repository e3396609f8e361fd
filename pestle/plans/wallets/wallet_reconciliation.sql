-- Wallets whose stored balance disagrees with their postings, in DuckDB SQL.
WITH owners AS (
    SELECT id AS user_id FROM app_users WHERE wallet IS NOT NULL
    UNION
    SELECT user_id FROM wallet_transactions
), posted AS (
    SELECT
        user_id,
        coalesce(sum(points) FILTER (transaction_type = 'credit'), 0)::BIGINT AS credited,
        coalesce(sum(points) FILTER (transaction_type = 'debit'), 0)::BIGINT AS debited
    FROM owners
    LEFT JOIN wallet_transactions USING (user_id)
    GROUP BY user_id
)
SELECT
    p.*,
    u.wallet.available_points,
    u.wallet.available_points - p.credited + p.debited AS difference,
    CASE WHEN u.wallet IS NULL THEN 'no_wallet' WHEN difference IS NULL THEN 'no_balance' ELSE 'mismatch' END AS finding
FROM posted p
LEFT JOIN app_users u ON u.id = p.user_id
WHERE difference IS DISTINCT FROM 0
