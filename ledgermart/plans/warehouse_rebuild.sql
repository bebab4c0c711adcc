SELECT
    transaction_id, transaction_amount, f.currency_code, transaction_amount_uah, first_name, status, account_type,
    transaction_type, f.merchant_name, category, year(full_date) AS year, monthname(full_date) AS month_name
FROM fact_transactions f
JOIN calendar_days ON full_date = transaction_date_key
JOIN dim_customer c ON c.customer_id = f.customer_id AND c.valid_from = f.customer_valid_from
JOIN dim_account USING (account_id)
LEFT JOIN dim_merchant m ON m.mcc = f.mcc AND m.merchant_name IS NOT DISTINCT FROM f.merchant_name
