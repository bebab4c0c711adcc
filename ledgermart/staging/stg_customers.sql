SELECT * EXCLUDE (as_landed)
FROM cleaned_customer_images
QUALIFY _ingested_at = max(_ingested_at) OVER (PARTITION BY customer_id)
