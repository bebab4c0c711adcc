WITH owned AS (
    SELECT t.transaction_id, t.transaction_timestamp, h.account_id, h.customer_id
    FROM stg_transactions t
    JOIN (SELECT *, valid_from = min(valid_from) OVER (PARTITION BY account_id) AS is_first FROM dim_account_history) h
    ON h.account_id = t.account_id AND (h.is_first OR h.valid_from <= t.transaction_timestamp)
        AND (h.is_current OR t.transaction_timestamp < h.valid_to)
)
SELECT
    u.transaction_date AS transaction_date_key, u.amount AS transaction_amount, u.currency_code,
    u.amount_uah AS transaction_amount_uah, transaction_id, account_id, c.customer_id,
    c.valid_from AS customer_valid_from, m.mcc, m.merchant_name, transaction_type, transaction_category,
    a.customer_id AS current_customer_id
FROM owned t
JOIN transactions_in_uah u USING (transaction_id)
JOIN classify_transactions USING (transaction_id)
LEFT JOIN extract_merchants m USING (transaction_id)
JOIN dim_account a USING (account_id)
ASOF JOIN dim_customer c ON c.customer_id = t.customer_id AND c.valid_from <= t.transaction_timestamp
