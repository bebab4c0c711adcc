SELECT
    _request_date AS rate_date, typed_day AS exchange_date, upper(currency_text) AS currency_code,
    typed_rate AS rate_to_uah, _ingested_at
FROM typed_quotes
