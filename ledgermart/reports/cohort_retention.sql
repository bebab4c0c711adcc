WITH members AS (
    SELECT
        customer_id, date_trunc('month', registration_date)::DATE AS cohort_month,
        count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM stg_customers
)
SELECT
    cohort_month,
    month AS activity_month,
    date_diff('month', cohort_month, month)::INTEGER AS months_since,
    cohort_size,
    count(DISTINCT customer_id) AS active_customers,
    active_customers / cohort_size AS retention
FROM members
JOIN purchases USING (customer_id)
WHERE month >= cohort_month
GROUP BY cohort_month, month, cohort_size
