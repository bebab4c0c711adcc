SELECT
    transaction_id, account_id, a.customer_id, a.account_type,
    (
        SELECT status
        FROM dim_customer c
        WHERE c.customer_id = a.customer_id AND t.transaction_timestamp < coalesce(c.valid_to, 'infinity')
        ORDER BY c.valid_from
        LIMIT 1
    ) AS customer_status,
    t.transaction_timestamp, transaction_type, t.mcc, m.merchant_name, k.category,
    t.amount, t.currency_code, amount_uah,
    if(
        t.transaction_timestamp IS NOT NULL AND amount_uah < 0
            AND transaction_type IN ('POS Purchase', 'Bill Payment', 'Online Subscription'),
        -amount_uah,
        NULL
    ) AS spend_uah
FROM stg_transactions t
JOIN transactions_in_uah USING (transaction_id)
JOIN classify_transactions USING (transaction_id)
LEFT JOIN extract_merchants m USING (transaction_id)
LEFT JOIN stg_accounts a USING (account_id)
LEFT JOIN (SELECT DISTINCT mcc, category FROM dim_merchant) k ON k.mcc = m.mcc
