SELECT
    'stg_customers' AS table_name, (SELECT count(*) FROM raw_customers) AS raw_rows,
    count(*) AS row_count, count(DISTINCT customer_id) AS distinct_keys, max(_ingested_at) AS last_ingested_at
FROM stg_customers
UNION ALL
SELECT 'stg_accounts', (SELECT count(*) FROM raw_accounts), count(*), count(DISTINCT account_id), max(_ingested_at)
FROM stg_accounts
UNION ALL
SELECT
    'stg_transactions', (SELECT count(*) FROM raw_transactions),
    count(*), count(DISTINCT transaction_id), max(_ingested_at)
FROM stg_transactions
UNION ALL
SELECT 'stg_currency_rates', (SELECT count(*) FROM raw_fx_rates), count(*), count(DISTINCT rate_date), max(_ingested_at)
FROM stg_currency_rates
UNION ALL
SELECT 'stg_app_events', (SELECT count(*) FROM raw_app_events), count(*), count(DISTINCT event_id), max(_ingested_at)
FROM stg_app_events
UNION ALL
SELECT 'stg_mcc_directory', (SELECT count(*) FROM raw_mcc_codes), count(*), count(DISTINCT mcc), max(_ingested_at)
FROM stg_mcc_directory
