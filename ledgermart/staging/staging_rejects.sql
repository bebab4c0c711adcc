SELECT *
FROM (
    SELECT 'raw_customers', 'registration_date', id, registration_date, _ingested_at
    FROM raw_customers
    WHERE try_cast(regexp_extract(registration_date, '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE) IS NULL
    UNION ALL
    SELECT 'raw_accounts', 'credit_limit', id, credit_limit, _ingested_at
    FROM typed_account_rows
    WHERE typed_limit IS NULL
    UNION ALL
    SELECT 'raw_accounts', 'balance', id, balance, _ingested_at FROM typed_account_rows WHERE typed_balance IS NULL
    UNION ALL
    SELECT 'raw_accounts', 'created_at', id, created_at, _ingested_at FROM typed_account_rows WHERE typed_time IS NULL
    UNION ALL
    SELECT 'raw_transactions', 'transaction_date', transaction_id, transaction_date, _ingested_at
    FROM raw_transactions
    WHERE transaction_id IN (SELECT transaction_id FROM stg_transactions WHERE transaction_timestamp IS NULL)
    UNION ALL
    SELECT 'raw_app_events', 'event_payload', NULL, event_payload, _ingested_at
    FROM raw_app_events
    WHERE NOT json_valid(event_payload)
    UNION ALL
    SELECT 'raw_app_events', 'timestamp', event_id, time_text, _ingested_at
    FROM parsed_messages
    WHERE event_timestamp IS NULL
    UNION ALL
    SELECT 'raw_fx_rates', 'rates_payload', _request_date::VARCHAR, rates_payload, _ingested_at
    FROM raw_fx_rates
    WHERE NOT json_valid(rates_payload)
    UNION ALL
    SELECT 'raw_fx_rates', 'rate', _request_date::VARCHAR, rate_text, _ingested_at
    FROM typed_quotes
    WHERE typed_rate IS NULL
    UNION ALL
    SELECT 'raw_fx_rates', 'exchangedate', _request_date::VARCHAR, day_text, _ingested_at
    FROM typed_quotes
    WHERE typed_day IS NULL
) AS untyped (table_name, field_name, record_id, raw_value, _ingested_at)
WHERE raw_value IS NOT NULL
