SELECT
    full_date, year(full_date) AS year, quarter(full_date) AS quarter, month(full_date) AS month,
    monthname(full_date) AS month_name, day(full_date) AS day, dayname(full_date) AS day_of_week,
    count(transaction_id) AS transaction_count,
    sum(greatest(transaction_amount_uah, 0)) AS inflow_uah,
    sum(greatest(-transaction_amount_uah, 0)) AS outflow_uah
FROM calendar_days
LEFT JOIN fact_transactions ON transaction_date_key = full_date
GROUP BY full_date
