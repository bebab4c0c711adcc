-- The unique events that have a customer and a time, with their month.
SELECT *, date_trunc('month', event_timestamp)::DATE AS month
FROM app_events_unique
WHERE customer_id IS NOT NULL AND event_timestamp IS NOT NULL
