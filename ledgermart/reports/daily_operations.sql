SELECT
    transaction_timestamp::DATE AS transaction_date,
    transaction_type,
    count(*) AS transaction_count,
    count(DISTINCT account_id) AS account_count,
    sum(greatest(amount_uah, 0)) AS inflow_uah,
    sum(greatest(-amount_uah, 0)) AS outflow_uah,
    count(*) - count(amount_uah) AS unconverted_count
FROM transactions_enriched
GROUP BY ALL
