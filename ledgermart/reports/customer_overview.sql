SELECT
    customer_id,
    status,
    (SELECT count(*) FROM stg_accounts WHERE customer_id = c.customer_id) AS account_count,
    (SELECT count(*) FROM transactions_enriched WHERE customer_id = c.customer_id) AS transaction_count,
    (SELECT max(transaction_timestamp) FROM transactions_enriched WHERE customer_id = c.customer_id)
        AS last_transaction_at,
    (SELECT coalesce(sum(p.spend_uah), 0) FROM purchases p WHERE customer_id = c.customer_id) AS spend_uah,
    (
        SELECT category
        FROM purchases p
        WHERE customer_id = c.customer_id AND category IS NOT NULL
        GROUP BY category
        ORDER BY sum(p.spend_uah) DESC, category
        LIMIT 1
    ) AS top_category,
    (SELECT count(*) FROM app_events_unique WHERE customer_id = c.customer_id) AS event_count,
    (
        SELECT last(device ORDER BY event_timestamp, event_id)
        FROM customer_events
        WHERE customer_id = c.customer_id AND device IS NOT NULL
    ) AS last_device
FROM stg_customers c
