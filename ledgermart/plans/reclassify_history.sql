SELECT
    transaction_type AS old_type,
    transaction_category AS old_category,
    if(starts_with(lower(description), 'povernennya:'), 'Refund', transaction_type) AS new_type,
    if(amount > 0, 'Credit', 'Debit') AS new_category,
    count(*) AS transaction_count,
    count(DISTINCT account_id) AS account_count
FROM stg_transactions
JOIN classify_transactions USING (transaction_id)
GROUP BY ALL
