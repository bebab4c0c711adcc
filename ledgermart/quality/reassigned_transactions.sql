SELECT
    transaction_id, t.account_id, transaction_timestamp, amount, t.currency_code,
    past.customer_id AS owner_then, present.customer_id AS owner_now
FROM stg_transactions t
ASOF JOIN cleaned_account_images past ON past.account_id = t.account_id AND past._ingested_at <= transaction_timestamp
JOIN stg_accounts present ON present.account_id = t.account_id
WHERE owner_then IS DISTINCT FROM owner_now
