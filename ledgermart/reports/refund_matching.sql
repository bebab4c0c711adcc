WITH at_shops AS (
    SELECT *, regexp_replace(
        regexp_replace(regexp_replace(lower(description), '^(povernennya|pokupka|oplata): ', ''), '(,| #).*', '', 's'),
        '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'
    ) AS shop
    FROM stg_transactions
    WHERE transaction_timestamp IS NOT NULL
)
SELECT DISTINCT ON (r.transaction_id)
    r.transaction_id AS refund_id, r.account_id, r.amount AS refund_amount,
    c.transaction_id AS charge_id, c.amount AS charge_amount, c.transaction_timestamp AS charged_at
FROM at_shops r
LEFT JOIN at_shops c
    ON c.account_id = r.account_id AND c.currency_code = r.currency_code AND c.shop = r.shop AND -c.amount >= r.amount
    AND c.transaction_timestamp BETWEEN r.transaction_timestamp - INTERVAL 90 DAYS AND r.transaction_timestamp
WHERE r.amount > 0 AND starts_with(lower(r.description), 'povernennya: ')
ORDER BY c.transaction_timestamp DESC, c.transaction_id DESC
