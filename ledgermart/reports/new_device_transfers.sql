WITH new_devices AS (
    SELECT customer_id, device, min(event_timestamp) AS first_login_at
    FROM customer_events
    WHERE event_type = 'user_login' AND device IS NOT NULL
    GROUP BY customer_id, device
    QUALIFY first_login_at > min(first_login_at) OVER (PARTITION BY customer_id)
)
SELECT customer_id, device, first_login_at, count(*) AS transfer_count, coalesce(sum(abs(amount_uah)), 0) AS sent_uah
FROM new_devices
JOIN transactions_enriched USING (customer_id)
WHERE transaction_type = 'P2P Transfer' AND amount < 0
    AND transaction_timestamp BETWEEN first_login_at AND first_login_at + INTERVAL 60 MINUTES
GROUP BY ALL
