-- The enriched transactions that are purchases, with their day and month.
SELECT *, transaction_timestamp::DATE AS day, date_trunc('month', transaction_timestamp)::DATE AS month
FROM transactions_enriched
WHERE spend_uah IS NOT NULL
