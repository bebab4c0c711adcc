WITH flagged AS (
    SELECT *, coalesce(event_timestamp > lag(event_timestamp) OVER in_order + INTERVAL 30 MINUTES, true) AS opens
    FROM customer_events
    WINDOW in_order AS (PARTITION BY customer_id ORDER BY event_timestamp, event_id)
), numbered AS (
    SELECT *, sum(opens::INTEGER) OVER (PARTITION BY customer_id ORDER BY event_timestamp, event_id) AS session_no
    FROM flagged
)
SELECT
    customer_id,
    min(event_timestamp) AS session_start,
    max(event_timestamp) AS session_end,
    count(*) AS event_count,
    count(DISTINCT feature_name) AS feature_count,
    first(event_type ORDER BY event_timestamp, event_id) AS first_event_type,
    last(event_type ORDER BY event_timestamp, event_id) AS last_event_type
FROM numbered
GROUP BY customer_id, session_no
