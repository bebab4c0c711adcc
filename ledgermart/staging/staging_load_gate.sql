SELECT
    table_name,
    _ingested_at::DATE AS load_date,
    count(*) FILTER (NOT is_reject) AS row_count,
    count(*) FILTER (is_reject) AS rejected_values,
    rejected_values = 0 AS accepted
FROM (
    SELECT table_name, _ingested_at, true AS is_reject FROM staging_rejects
    UNION ALL SELECT 'raw_customers', _ingested_at, false FROM raw_customers
    UNION ALL SELECT 'raw_accounts', _ingested_at, false FROM raw_accounts
    UNION ALL SELECT 'raw_transactions', _ingested_at, false FROM raw_transactions
    UNION ALL SELECT 'raw_app_events', _ingested_at, false FROM raw_app_events
    UNION ALL SELECT 'raw_fx_rates', _ingested_at, false FROM raw_fx_rates
)
GROUP BY table_name, load_date
