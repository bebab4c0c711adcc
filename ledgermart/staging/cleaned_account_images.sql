-- The cleaned account log, with one image per account and load time.
SELECT DISTINCT ON (a.id, a._ingested_at)
    a.id AS account_id, a.customer_id, a.account_number, upper(a.account_type) AS account_type,
    upper(a.currency) AS currency_code, a.typed_limit AS credit_limit, a.typed_balance AS balance,
    a.typed_time AS created_at, a._ingested_at, a._source_system
FROM typed_account_rows a
ORDER BY a.customer_id DESC, a.account_number DESC, a.account_type DESC, a.currency DESC, a.credit_limit DESC,
    a.balance DESC, a.created_at DESC, a._source_system DESC
