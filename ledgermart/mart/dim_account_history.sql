SELECT
    account_id, customer_id, account_type, currency_code, credit_limit,
    _ingested_at AS valid_from,
    lead(_ingested_at) OVER (PARTITION BY account_id ORDER BY _ingested_at) AS valid_to,
    valid_to IS NULL AS is_current
FROM (
    SELECT *, (customer_id, account_type, currency_code, credit_limit) AS tracked
    FROM cleaned_account_images
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY account_id ORDER BY _ingested_at)
)
