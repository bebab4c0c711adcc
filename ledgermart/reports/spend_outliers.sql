SELECT
    transaction_id, account_id, spend_uah,
    count(*) OVER history AS history_count,
    sum(spend_uah) OVER history::DOUBLE / history_count AS history_mean_uah
FROM purchases
WHERE account_id IS NOT NULL
WINDOW history AS (
    PARTITION BY account_id ORDER BY transaction_timestamp, transaction_id ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING
)
QUALIFY history_count >= 10 AND spend_uah * history_count > 10 * sum(spend_uah) OVER history
