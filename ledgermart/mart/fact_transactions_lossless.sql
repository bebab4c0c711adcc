WITH versions AS (
    SELECT customer_id, _ingested_at AS valid_from, (first_name, last_name, status) AS tracked
    FROM cleaned_customer_images
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY customer_id ORDER BY _ingested_at)
), named AS (
    SELECT
        transaction_id, mcc,
        regexp_replace(regexp_replace(description, '^(Pokupka|Oplata): ', '', 'i'), '(,| #).*', '', 's') AS cut,
        if(contains(cut, chr(10)), NULL, regexp_replace(cut, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) AS name
    FROM stg_transactions
    WHERE mcc NOT IN ('UNKNOWN', '4829')
)
SELECT
    transaction_timestamp::DATE AS transaction_date_key, amount AS transaction_amount, currency_code,
    amount_uah AS transaction_amount_uah, transaction_id, account_id, customer_id,
    (
        SELECT coalesce(max(valid_from) FILTER (valid_from <= t.transaction_timestamp), min(valid_from))
        FROM versions v
        WHERE v.customer_id = t.customer_id AND t.transaction_timestamp IS NOT NULL
    ) AS customer_valid_from,
    named.mcc, named.name AS merchant_name, t.transaction_type, transaction_category
FROM transactions_enriched t
JOIN classify_transactions USING (transaction_id)
LEFT JOIN named USING (transaction_id)
