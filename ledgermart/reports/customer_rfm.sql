SELECT
    *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY purchase_count) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY spend_uah) - 1) // count(*) OVER ())::INTEGER AS spend_score
FROM (
    SELECT
        customer_id, DATE '2024-10-01' - max(day) AS recency_days, count(*) AS purchase_count,
        sum(spend_uah) AS spend_uah
    FROM purchases
    WHERE customer_id IS NOT NULL AND day < DATE '2024-10-01'
    GROUP BY customer_id
)
