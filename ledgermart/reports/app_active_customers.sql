SELECT
    day::DATE AS activity_date,
    count(DISTINCT customer_id) FILTER (event_timestamp >= day) AS active_1d,
    count(DISTINCT customer_id) FILTER (event_timestamp >= day - INTERVAL 6 DAYS) AS active_7d,
    count(DISTINCT customer_id) AS active_28d
FROM generate_series(DATE '2023-10-01', DATE '2024-09-30', INTERVAL 1 DAY) AS days (day)
LEFT JOIN customer_events ON event_timestamp::DATE BETWEEN day::DATE - 27 AND day::DATE
GROUP BY day
