SELECT
    u.transaction_date AS transaction_date_key, u.amount AS transaction_amount, u.currency_code,
    u.amount_uah AS transaction_amount_uah, transaction_id, account_id, c.customer_id,
    c.valid_from AS customer_valid_from, m.mcc, m.merchant_name, transaction_type, transaction_category
FROM stg_transactions t
JOIN transactions_in_uah u USING (transaction_id)
JOIN classify_transactions USING (transaction_id)
LEFT JOIN extract_merchants m USING (transaction_id)
JOIN dim_account a USING (account_id)
ASOF JOIN dim_customer c ON c.customer_id = a.customer_id AND c.valid_from <= t.transaction_timestamp
