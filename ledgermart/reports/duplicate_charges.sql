SELECT
    transaction_id, account_id, amount, currency_code, transaction_timestamp,
    lag(transaction_id) OVER alike AS previous_transaction_id,
    lag(transaction_timestamp) OVER alike AS previous_timestamp
FROM stg_transactions
WHERE amount < 0 AND account_id IS NOT NULL AND currency_code IS NOT NULL AND description IS NOT NULL
WINDOW alike AS (
    PARTITION BY account_id, amount, currency_code, description ORDER BY transaction_timestamp, transaction_id
)
QUALIFY transaction_timestamp <= previous_timestamp + INTERVAL 120 SECONDS
