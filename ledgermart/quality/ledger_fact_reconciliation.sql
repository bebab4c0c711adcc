SELECT
    CASE
        WHEN transaction_id IN (SELECT transaction_id FROM fact_transactions) THEN 'loaded'
        WHEN a.account_id IS NULL THEN 'unknown_account'
        WHEN (a.customer_id IN (SELECT customer_id FROM dim_customer)) IS NOT TRUE THEN 'unknown_customer'
        WHEN transaction_timestamp IS NULL THEN 'no_time'
        ELSE 'before_first_version'
    END AS outcome,
    t.currency_code,
    count(*) AS transaction_count,
    coalesce(sum(amount), 0) AS total_amount
FROM stg_transactions t
LEFT JOIN stg_accounts a ON a.account_id = t.account_id
GROUP BY outcome, t.currency_code
