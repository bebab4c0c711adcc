SELECT
    *,
    (
        SELECT max(rate_date)
        FROM daily_rates r
        WHERE r.currency_code = t.currency_code AND rate_date < transaction_date
    ) AS last_rate_date
FROM (
    SELECT currency_code, transaction_date, count(*) AS transaction_count, coalesce(sum(amount), 0) AS total_amount
    FROM transactions_in_uah
    WHERE rate_to_uah IS NULL AND currency_code IS NOT NULL AND transaction_date IS NOT NULL
    GROUP BY ALL
) t
