WITH edges AS (
    SELECT
        payer.customer_id AS payer_id,
        payee.customer_id AS payee_id,
        count(*) AS transfer_count,
        coalesce(sum(abs(amount_uah)), 0) AS sent_uah,
        min(transaction_timestamp) AS first_at,
        max(transaction_timestamp) AS last_at
    FROM stg_transactions t
    JOIN transactions_in_uah USING (transaction_id)
    JOIN stg_accounts payer ON payer.account_id = t.account_id
    JOIN stg_accounts payee ON payee.account_id = regexp_extract(lower(description), '#([a-z0-9]*)', 1)
    WHERE t.amount < 0 AND starts_with(lower(description), 'perekaz na kartu #') AND payer_id <> payee_id
    GROUP BY ALL
)
SELECT *, EXISTS (FROM edges back WHERE back.payer_id = e.payee_id AND back.payee_id = e.payer_id) AS is_mutual
FROM edges e
