-- The rate in force for each currency and day, and the one that was first published.
SELECT
    currency_code,
    rate_date,
    first(rate_to_uah ORDER BY _ingested_at DESC, rate_to_uah DESC) AS rate,
    first(rate_to_uah ORDER BY _ingested_at, rate_to_uah DESC) AS first_rate
FROM stg_currency_rates
WHERE currency_code IS NOT NULL AND rate_to_uah IS NOT NULL
GROUP BY ALL
