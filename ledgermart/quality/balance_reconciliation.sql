WITH periods AS (
    SELECT
        account_id, currency_code, lag(_ingested_at) OVER history AS period_start, _ingested_at AS period_end,
        balance - lag(balance) OVER history AS balance_change
    FROM cleaned_account_images
    WHERE balance IS NOT NULL
    WINDOW history AS (PARTITION BY account_id ORDER BY _ingested_at)
    QUALIFY period_start IS NOT NULL
)
SELECT
    p.account_id, period_start, period_end, balance_change,
    coalesce(sum(amount) FILTER (t.currency_code = p.currency_code), 0) AS ledger_change,
    count(transaction_id) - count(amount) FILTER (t.currency_code = p.currency_code) AS other_transactions,
    balance_change - ledger_change AS difference
FROM periods p
LEFT JOIN stg_transactions t
    ON t.account_id = p.account_id AND transaction_timestamp > period_start AND transaction_timestamp <= period_end
GROUP BY p.account_id, period_start, period_end, balance_change
