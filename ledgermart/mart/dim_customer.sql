SELECT
    customer_id, first_name, last_name, status, registration_date,
    loaded AS valid_from,
    min(loaded) OVER later AS valid_to,
    count(*) OVER later = 0 AS is_current
FROM (
    SELECT *, _ingested_at AS loaded
    FROM cleaned_customer_images
    QUALIFY as_landed IS DISTINCT FROM lag(as_landed) OVER (PARTITION BY customer_id ORDER BY loaded)
)
WINDOW later AS (PARTITION BY customer_id ORDER BY loaded ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
