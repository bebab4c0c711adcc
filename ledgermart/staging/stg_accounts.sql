SELECT *
FROM cleaned_account_images
QUALIFY _ingested_at = max(_ingested_at) OVER (PARTITION BY account_id)
