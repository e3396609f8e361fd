-- Wallet totals since 2024, true and with the pairs really built, in DuckDB SQL.
WITH recent AS (
    FROM wallet_transactions WHERE created_at > TIMESTAMP '2023-12-31 18:30:00'
), truth AS (
    SELECT
        user_id,
        count(*) FILTER (transaction_type = 'credit') AS credits,
        count(*) FILTER (transaction_type = 'debit') AS debits,
        coalesce(sum(points) FILTER (transaction_type = 'credit'), 0)::BIGINT AS credited,
        coalesce(sum(points) FILTER (transaction_type = 'debit'), 0)::BIGINT AS debited
    FROM recent
    GROUP BY user_id
), paired AS (
    SELECT
        user_id,
        coalesce(sum(earning.points), 0)::BIGINT AS paired_credited,
        coalesce(sum(spending.points), 0)::BIGINT AS paired_debited
    FROM (FROM recent WHERE transaction_type = 'credit') earning
    LEFT JOIN (FROM recent WHERE transaction_type = 'debit') spending USING (user_id)
    GROUP BY user_id
)
SELECT * FROM truth JOIN paired USING (user_id) WHERE (credited, debited) <> (paired_credited, paired_debited)
