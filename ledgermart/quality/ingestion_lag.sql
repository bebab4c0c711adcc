WITH lags AS (
    SELECT feed, _ingested_at::DATE AS load_date, floor((epoch_us(_ingested_at) - epoch_us(own)) / 1e6)::BIGINT AS lag
    FROM (
        SELECT 'transactions' AS feed, _ingested_at, transaction_timestamp AS own FROM stg_transactions
        UNION ALL
        SELECT 'app_events', _ingested_at, event_timestamp FROM stg_app_events
    )
)
SELECT
    feed,
    load_date,
    count(*) AS row_count,
    count(*) - count(lag) AS untimed_rows,
    count(*) FILTER (lag < 0) AS early_rows,
    count(*) FILTER (lag > 86400) AS late_rows,
    list(lag ORDER BY lag)[ceil(0.5 * count(lag))::BIGINT] AS median_lag_seconds,
    list(lag ORDER BY lag)[ceil(0.95 * count(lag))::BIGINT] AS p95_lag_seconds,
    max(lag) AS max_lag_seconds
FROM lags
GROUP BY feed, load_date
