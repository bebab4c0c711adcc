SELECT
    transaction_id,
    transaction_timestamp::DATE AS transaction_date,
    amount,
    t.currency_code,
    if(t.currency_code = 'UAH', 1, rate) AS rate_to_uah,
    (amount * rate_to_uah)::DECIMAL(38, 9) AS amount_uah
FROM stg_transactions t
LEFT JOIN daily_rates r ON r.currency_code = t.currency_code AND r.rate_date = transaction_timestamp::DATE
