-- Credits and debits posted more than once, in DuckDB SQL.
SELECT user_id, transaction_type, points, summary, created_at, id AS transaction_id, count(*) OVER alike AS copies,
    (sum(points) OVER alike - points)::BIGINT AS excess_points
FROM wallet_transactions
WHERE transaction_type IN ('credit', 'debit')
WINDOW alike AS (PARTITION BY user_id, transaction_type, points, summary, created_at)
QUALIFY copies > 1 AND id = min(id) OVER alike
