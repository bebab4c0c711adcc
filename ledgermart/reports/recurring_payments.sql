SELECT
    account_id, merchant_name, count(*) AS payment_count, sum(p.spend_uah) AS spend_uah,
    min(day) AS first_date, max(day) AS last_date,
    last(p.spend_uah ORDER BY transaction_timestamp, transaction_id) AS last_spend_uah
FROM (
    SELECT *, day - lag(day) OVER (PARTITION BY account_id, merchant_name ORDER BY transaction_timestamp) AS gap
    FROM purchases
    WHERE account_id IS NOT NULL AND merchant_name <> ''
) p
GROUP BY account_id, merchant_name
HAVING count(*) >= 4 AND 4 * count(*) FILTER (gap BETWEEN 27 AND 33) >= 3 * count(gap)
