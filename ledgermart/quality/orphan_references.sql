SELECT relation, missing_id, count(*) AS row_count
FROM (
    SELECT 'account_customer', customer_id FROM stg_accounts ANTI JOIN stg_customers USING (customer_id)
    UNION ALL
    SELECT 'transaction_account', account_id FROM stg_transactions ANTI JOIN stg_accounts USING (account_id)
    UNION ALL
    SELECT 'transaction_mcc', nullif(mcc, 'UNKNOWN') FROM stg_transactions ANTI JOIN stg_mcc_directory USING (mcc)
    UNION ALL
    SELECT 'event_customer', customer_id FROM stg_app_events ANTI JOIN stg_customers USING (customer_id)
) AS unmatched (relation, missing_id)
WHERE missing_id IS NOT NULL
GROUP BY ALL
