WITH days AS (
    SELECT
        currency_code,
        unnest(generate_series(min(rate_date), (SELECT max(rate_date) FROM daily_rates), INTERVAL 1 DAY))::DATE AS day
    FROM daily_rates
    GROUP BY currency_code
)
SELECT d.currency_code, day AS rate_date, rate AS rate_to_uah, r.rate_date AS quoted_on, day - r.rate_date AS age_days
FROM days d
ASOF JOIN daily_rates r ON r.currency_code = d.currency_code AND r.rate_date <= day
