SELECT
    (4 - grouping(year) - grouping(quarter) - grouping(month) - grouping(category))::INTEGER AS level,
    year, quarter, month, category,
    count(*) AS transaction_count,
    count(DISTINCT customer_id) AS customer_count,
    -sum(transaction_amount_uah) AS outflow_uah
FROM (
    SELECT f.*, category, year(full_date) AS year, quarter(full_date) AS quarter, month(full_date) AS month
    FROM fact_transactions f
    JOIN calendar_days ON full_date = transaction_date_key
    LEFT JOIN dim_merchant m ON m.mcc = f.mcc AND m.merchant_name IS NOT DISTINCT FROM f.merchant_name
    WHERE transaction_amount_uah < 0
)
GROUP BY ROLLUP (year, quarter, month, category)
HAVING count(*) > 0
