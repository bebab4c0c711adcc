WITH loads AS (
    SELECT id, count(*) AS copies, count(DISTINCT r) AS images FROM raw_customers r GROUP BY id, _ingested_at
), landed AS (
    SELECT
        id AS customer_id, sum(copies)::BIGINT AS raw_rows, count(*) AS load_times,
        count(*) FILTER (images > 1) AS conflicting_loads
    FROM loads
    GROUP BY id
)
SELECT
    landed.*,
    (SELECT count(*) FROM dim_customer v WHERE v.customer_id = landed.customer_id) AS version_count,
    s.status AS staged_status,
    c.status AS current_status,
    (s.first_name, s.last_name, s.status, s.registration_date)
        IS NOT DISTINCT FROM (c.first_name, c.last_name, c.status, c.registration_date) AS layers_agree
FROM landed
JOIN stg_customers s USING (customer_id)
JOIN dim_customer c USING (customer_id)
WHERE c.is_current
