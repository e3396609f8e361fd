-- Debits of wallets that received a gift, in DuckDB SQL.
SELECT t.id AS transaction_id, t.user_id, t.points, t.summary, t.created_at
FROM wallet_transactions t
SEMI JOIN wallet_transactions gift
    ON gift.user_id = t.user_id AND regexp_matches(gift.summary, 'New year gift|Special Offer Gift')
WHERE t.transaction_type = 'debit'
