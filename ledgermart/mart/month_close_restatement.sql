WITH closes AS (
    SELECT first_day::DATE AS month, (first_day + INTERVAL 1 MONTH)::TIMESTAMPTZ AS closed_at
    FROM generate_series(DATE '2023-10-01', DATE '2024-09-01', INTERVAL 1 MONTH) AS months (first_day)
), dated AS (
    SELECT t.*, month, closed_at FROM stg_transactions t JOIN closes ON month = date_trunc('month', transaction_timestamp)::DATE
), owners AS (
    SELECT month, account_id, first(customer_id ORDER BY _ingested_at DESC) AS customer_id
    FROM cleaned_account_images JOIN closes ON _ingested_at < closed_at
    GROUP BY ALL
), quotes AS (
    SELECT month, currency_code, rate_date, first(rate_to_uah ORDER BY _ingested_at DESC, rate_to_uah DESC) AS rate
    FROM stg_currency_rates JOIN closes ON _ingested_at < closed_at
    WHERE rate_to_uah IS NOT NULL
    GROUP BY ALL
), closed AS (
    SELECT transaction_id, o.customer_id, (amount * if(t.currency_code = 'UAH', 1, rate))::DECIMAL(38, 9) AS worth
    FROM dated t
    JOIN owners o USING (month, account_id)
    ASOF JOIN dim_customer c ON c.customer_id = o.customer_id AND c.valid_from <= transaction_timestamp
    LEFT JOIN quotes q ON q.month = t.month AND q.currency_code = t.currency_code AND rate_date = transaction_timestamp::DATE
    WHERE t._ingested_at < closed_at
)
SELECT
    month,
    CASE
        WHEN _ingested_at >= closed_at THEN 'late'
        WHEN c.transaction_id IS NULL THEN 'resolved'
        WHEN f.transaction_id IS NULL THEN 'removed'
        WHEN c.customer_id <> f.customer_id THEN 'reassigned'
        WHEN worth IS DISTINCT FROM transaction_amount_uah THEN 'revalued'
        ELSE 'unchanged'
    END AS outcome,
    count(*) AS transaction_count,
    coalesce(sum(worth), 0) AS closed_uah,
    coalesce(sum(transaction_amount_uah), 0) AS final_uah,
    final_uah - closed_uah AS adjustment_uah
FROM dated t
LEFT JOIN closed c ON c.transaction_id = t.transaction_id
LEFT JOIN fact_transactions f ON f.transaction_id = t.transaction_id
WHERE c.transaction_id IS NOT NULL OR f.transaction_id IS NOT NULL
GROUP BY 1, 2
