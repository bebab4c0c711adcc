SELECT table_name, row_count, row_count AS distinct_keys, rows_used, dangling_facts
FROM (
    SELECT 'dim_datetime', (SELECT count(*) FROM calendar_days), count(DISTINCT full_date), count(*) - count(full_date)
    FROM fact_transactions
    LEFT JOIN calendar_days ON full_date = transaction_date_key
    UNION ALL
    SELECT 'dim_customer', (SELECT count(*) FROM dim_customer), count(DISTINCT (customer_id, customer_valid_from)), 0
    FROM fact_transactions
    UNION ALL
    SELECT 'dim_account', (SELECT count(*) FROM dim_account), count(DISTINCT account_id), 0
    FROM fact_transactions
    UNION ALL
    SELECT
        'dim_transaction_type', (SELECT count(*) FROM dim_transaction_type),
        count(DISTINCT (transaction_type, transaction_category)), 0
    FROM fact_transactions
    UNION ALL
    SELECT 'dim_merchant', (SELECT count(*) FROM dim_merchant), count(DISTINCT (mcc, merchant_name)), 0
    FROM fact_transactions
    WHERE mcc IS NOT NULL
    UNION ALL
    SELECT 'fact_transactions', count(*), count(*), 0
    FROM fact_transactions
) AS counted (table_name, row_count, rows_used, dangling_facts)
