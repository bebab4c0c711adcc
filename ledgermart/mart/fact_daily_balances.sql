WITH reported AS (
    SELECT account_id, day::DATE AS balance_date, customer_id, currency_code, _ingested_at AS reported_at, balance
    FROM cleaned_account_images, generate_series(DATE '2023-10-01', DATE '2024-09-30', INTERVAL 1 DAY) AS days (day)
    WHERE balance IS NOT NULL AND _ingested_at::DATE <= day::DATE
    QUALIFY row_number() OVER (PARTITION BY account_id, day ORDER BY _ingested_at DESC) = 1
), closed AS (
    SELECT r.account_id, balance_date, customer_id, r.currency_code, reported_at,
        any_value(balance) + coalesce(sum(amount), 0) AS closing_balance
    FROM reported r
    LEFT JOIN (SELECT *, transaction_timestamp::DATE AS booked_on FROM stg_transactions) t
    ON t.account_id = r.account_id AND t.currency_code = r.currency_code AND transaction_timestamp > reported_at
        AND booked_on <= balance_date
    GROUP BY ALL
)
SELECT c.*, (closing_balance * if(c.currency_code = 'UAH', 1, rate_to_uah))::DECIMAL(38, 9) AS closing_balance_uah
FROM closed c
LEFT JOIN daily_rates_filled f ON f.currency_code = c.currency_code AND rate_date = balance_date
