SELECT *
FROM (
    SELECT 'raw' AS layer, transaction_id, amount, currency, description, transaction_date FROM raw_transactions
    UNION ALL BY NAME
    SELECT 'staging' AS layer, transaction_id, amount, currency_code AS currency, description, transaction_timestamp
    FROM stg_transactions
    UNION ALL BY NAME
    SELECT
        'mart' AS layer, transaction_id, transaction_amount AS amount, currency_code AS currency,
        transaction_amount_uah AS amount_uah, first_name, monthname(full_date) AS month_name
    FROM fact_transactions
    JOIN calendar_days ON full_date = transaction_date_key
    JOIN dim_customer USING (customer_id)
    WHERE is_current AND valid_from = customer_valid_from
)
WHERE transaction_id = 'tx1000000000'
