SELECT
    event_id, e.customer_id, event_timestamp, e.transaction_id, transaction_timestamp, transaction_type, merchant_name,
    amount_uah,
    CASE
        WHEN t.transaction_id IS NULL THEN 'unknown_transaction'
        WHEN t.customer_id IS NULL OR e.customer_id IS NULL THEN 'unknown_customer'
        WHEN t.customer_id = e.customer_id THEN 'own'
        ELSE 'other_customer'
    END AS finding
FROM (SELECT *, details_payload ->> '$.transactionId' AS transaction_id FROM app_events_unique) e
LEFT JOIN transactions_enriched t ON t.transaction_id = e.transaction_id
WHERE event_type = 'support_chat_initiated' AND json_type(details_payload, '$.transactionId') = 'VARCHAR'
