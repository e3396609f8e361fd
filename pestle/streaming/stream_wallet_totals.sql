-- Wallet totals since 2024 once all postings have arrived, in DuckDB SQL.
SELECT
    user_id,
    count(*) AS transaction_count,
    coalesce(sum(points) FILTER (transaction_type = 'credit'), 0)::BIGINT AS total_credit_points,
    coalesce(sum(points) FILTER (transaction_type = 'debit'), 0)::BIGINT AS total_debit_points,
    total_credit_points - total_debit_points AS balance,
    max(created_at) AS last_transaction_at
FROM wallet_transactions
WHERE created_at > TIMESTAMP '2023-12-31 18:30:00' AND transaction_type IN ('credit', 'debit')
GROUP BY user_id
