SELECT month, is_new, previous_status, status, count(*) AS customer_count
FROM (
    SELECT
        month,
        min(valid_from) >= month AS is_new,
        last(status ORDER BY valid_from) FILTER (valid_from < month) AS previous_status,
        last(status ORDER BY valid_from) AS status
    FROM report_months
    JOIN dim_customer ON valid_from < month_end
    GROUP BY month, customer_id
)
GROUP BY ALL
