-- Every element of every rate response, with its day and rate typed beside the text.
SELECT
    _request_date,
    _ingested_at,
    json_value(quote, '$.cc') ->> '$' AS currency_text,
    json_value(quote, '$.exchangedate') ->> '$' AS day_text,
    json_value(quote, '$.rate') ->> '$' AS rate_text,
    try_strptime(regexp_extract(day_text, '^ *(\d\d?\.\d\d?\.\d{4}) *$', 1), '%d.%m.%Y')::DATE AS typed_day,
    try_cast(if(
        json_type(quote, '$.rate') = 'DOUBLE', rate_text, regexp_extract(rate_text, '^ *([+-]?\d{1,29}(\.\d+)?) *$', 1)
    ) AS DECIMAL(38, 9)) AS typed_rate
FROM (SELECT *, unnest(json_extract(try_cast(rates_payload AS JSON), '$[*]')) AS quote FROM raw_fx_rates)
