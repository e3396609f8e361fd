-- Credits and debits since 2024 beside the stored balances, in DuckDB SQL.
SELECT
    t.user_id,
    coalesce(sum(t.points) FILTER (t.transaction_type = 'credit'), 0)::BIGINT AS total_credit_points,
    coalesce(sum(t.points) FILTER (t.transaction_type = 'debit'), 0)::BIGINT AS total_debit_points,
    u.wallet.earned_points,
    u.wallet.spent_points,
    u.wallet.available_points,
    u.wallet.updated_at,
    string_agg(t.summary, ', ' ORDER BY t.summary) FILTER (t.transaction_type = 'credit') AS credit_transaction_summary,
    string_agg(t.summary, ', ' ORDER BY t.summary) FILTER (t.transaction_type = 'debit') AS debit_transaction_summary
FROM wallet_transactions t
LEFT JOIN app_users u ON u.id = t.user_id AND u.wallet.updated_at > TIMESTAMP '2023-12-31 18:30:00'
WHERE t.created_at > TIMESTAMP '2023-12-31 18:30:00'
GROUP BY ALL
HAVING bool_or(t.transaction_type = 'credit')
