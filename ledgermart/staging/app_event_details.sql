WITH details AS (
    SELECT event_id, event_type, details_payload AS d, [
        try_cast(if(
            json_type(value) = 'DOUBLE',
            value ->> '$',
            regexp_extract(value ->> '$', '^ *([+-]?\d{1,29}(\.\d+)?) *$', 1)
        ) AS DECIMAL(38, 9))
        FOR value IN json_extract(details_payload, ['$.initialCreditLimit', '$.amount', '$.oldLimit', '$.newLimit'])
    ] AS numbers
    FROM app_events_unique
)
SELECT
    event_id,
    event_type,
    json_value(d, '$.screen') ->> '$' AS screen,
    if(json_type(d, '$.success') = 'BOOLEAN', (d ->> '$.success') = 'true', NULL) AS success,
    json_value(d, '$.reason') ->> '$' AS reason,
    json_value(d, '$.accountType') ->> '$' AS account_type,
    numbers[1] AS initial_credit_limit,
    json_value(d, '$.fromAccount') ->> '$' AS from_account,
    json_value(d, '$.toCard') ->> '$' AS to_card,
    json_value(d, '$.fromName') ->> '$' AS from_name,
    numbers[2] AS amount,
    json_value(d, '$.currency') ->> '$' AS currency,
    json_value(d, '$.topic') ->> '$' AS topic,
    json_value(d, '$.transactionId') ->> '$' AS transaction_id,
    numbers[3] AS old_limit,
    numbers[4] AS new_limit,
    json_value(d, '$.month') ->> '$' AS month,
    if(json_type(d, '$.selectedCategories') = 'ARRAY', json_array_length(d, '$.selectedCategories'), NULL)::BIGINT
        AS category_count
FROM details
