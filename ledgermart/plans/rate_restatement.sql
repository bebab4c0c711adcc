SELECT
    transaction_id, currency_code, rate_date, first_rate AS old_rate, rate AS new_rate,
    (amount * first_rate)::DECIMAL(38, 9) AS old_amount_uah,
    (amount * rate)::DECIMAL(38, 9) AS new_amount_uah,
    new_amount_uah - old_amount_uah AS adjustment_uah
FROM stg_transactions
JOIN daily_rates USING (currency_code)
WHERE rate_date = transaction_timestamp::DATE AND currency_code <> 'UAH' AND amount IS NOT NULL AND first_rate <> rate
