SELECT customer_id, _ingested_at AS changed_at, field_name, lag(new_value) OVER history AS old_value, new_value
FROM (
    SELECT
        customer_id,
        _ingested_at,
        unnest(['first_name', 'last_name', 'phone_number', 'status', 'registration_date']) AS field_name,
        unnest([first_name, last_name, phone_number, status, registration_date::VARCHAR]) AS new_value
    FROM cleaned_customer_images
)
WINDOW history AS (PARTITION BY customer_id, field_name ORDER BY _ingested_at)
QUALIFY row_number() OVER history > 1 AND old_value IS DISTINCT FROM new_value
