SELECT
    transaction_id,
    account_id,
    amount,
    upper(currency) AS currency_code,
    regexp_replace(description, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS description,
    coalesce(mcc, 'UNKNOWN') AS mcc,
    try_cast(regexp_extract(
        transaction_date, '^ *(\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?) *$', 1
    ) AS TIMESTAMPTZ) AS transaction_timestamp,
    _ingested_at,
    _source_system
FROM raw_transactions
