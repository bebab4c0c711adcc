WITH RECURSIVE holdings AS (
    SELECT *
    FROM (
        SELECT id, 'phone' AS kind, regexp_replace(phone_number, '\D', '', 'g') AS value
        FROM raw_customers
        WHERE length(value) >= 10
        UNION
        SELECT customer_id, 'address', ip_address
        FROM app_events_unique
        WHERE event_type = 'user_login' AND ip_address <> '' AND customer_id IN (SELECT id FROM raw_customers)
    )
    QUALIFY count(*) OVER (PARTITION BY kind, value) <= 20
), connected AS (
    SELECT id AS customer_id, id AS other_id FROM raw_customers
    UNION
    SELECT customer_id, theirs.id
    FROM connected
    JOIN holdings ours ON ours.id = other_id
    JOIN holdings theirs USING (kind, value)
)
SELECT customer_id, min(other_id) AS group_id, count(DISTINCT other_id) AS group_size
FROM connected
GROUP BY customer_id
