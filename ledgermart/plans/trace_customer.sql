SELECT
    layer, row_number() OVER (PARTITION BY layer ORDER BY recorded_at, status NULLS FIRST) AS row_no,
    customer_id, first_name, status, registration_date, recorded_at, valid_to, is_current
FROM (
    SELECT 'raw' AS layer, id AS customer_id, status, _ingested_at AS recorded_at FROM raw_customers
    UNION ALL BY NAME
    SELECT 'staging' AS layer, customer_id, first_name, status, registration_date, _ingested_at AS recorded_at
    FROM stg_customers
    UNION ALL BY NAME
    SELECT 'mart' AS layer, customer_id, status, valid_from AS recorded_at, valid_to, is_current FROM dim_customer
)
WHERE customer_id = 'cu1000000'
