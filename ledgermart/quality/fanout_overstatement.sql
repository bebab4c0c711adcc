SELECT
    date_trunc('month', transaction_date_key)::DATE AS month,
    count(*) AS transaction_count,
    sum(a.joined_rows)::BIGINT AS joined_rows,
    coalesce(sum(transaction_amount_uah), 0) AS net_uah,
    coalesce(sum(transaction_amount_uah * a.joined_rows), 0) AS joined_net_uah
FROM fact_transactions
JOIN fact_fanout_audit a USING (transaction_id)
GROUP BY month
