SELECT
    transaction_id, account_id, currency_code, transaction_timestamp, amount,
    row_number() OVER statement AS line_no,
    sum(amount) OVER statement AS running_total,
    sum(greatest(-amount, 0)) OVER (
        PARTITION BY account_id, currency_code
        ORDER BY epoch_us(transaction_timestamp) RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW
    ) AS outflow_24h
FROM stg_transactions
WHERE account_id IS NOT NULL AND currency_code IS NOT NULL AND amount IS NOT NULL AND transaction_timestamp IS NOT NULL
WINDOW statement AS (PARTITION BY account_id, currency_code ORDER BY transaction_timestamp, transaction_id)
