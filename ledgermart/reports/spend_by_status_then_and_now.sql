SELECT
    date_trunc('month', transaction_date_key)::DATE AS month,
    past.status AS status_then,
    present.status AS status_now,
    account_type,
    count(*) AS transaction_count,
    count(DISTINCT f.customer_id) AS customer_count,
    -sum(transaction_amount_uah) AS outflow_uah
FROM fact_transactions f
JOIN dim_account USING (account_id)
JOIN dim_customer past ON past.customer_id = f.customer_id AND past.valid_from = f.customer_valid_from
JOIN dim_customer present ON present.customer_id = f.customer_id AND present.is_current
WHERE transaction_amount_uah < 0
GROUP BY ALL
