SELECT
    month,
    feature_name,
    count(*) AS event_count,
    count(DISTINCT customer_id) AS customer_count,
    count(DISTINCT customer_id) FILTER (month = first_month) AS first_time_customers,
    customer_count / users AS reach
FROM (
    SELECT
        *,
        min(month) OVER (PARTITION BY customer_id, feature_name) AS first_month,
        count(DISTINCT customer_id) OVER (PARTITION BY month) AS users
    FROM customer_events
)
WHERE feature_name IS NOT NULL
GROUP BY month, feature_name, users
