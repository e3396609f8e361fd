-- Every wallet's postings with a running balance, in DuckDB SQL.
SELECT
    id AS transaction_id,
    user_id,
    row_number() OVER in_order::INT AS entry_no,
    transaction_type,
    points,
    summary,
    created_at,
    sum(coalesce(points, 0) * CASE transaction_type WHEN 'credit' THEN 1 WHEN 'debit' THEN -1 ELSE 0 END)
        OVER in_order::BIGINT AS balance
FROM wallet_transactions
WHERE user_id IN (SELECT id FROM app_users WHERE wallet IS NOT NULL)
WINDOW in_order AS (PARTITION BY user_id ORDER BY created_at, id)
