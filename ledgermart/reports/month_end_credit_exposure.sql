SELECT
    month, account_type, currency_code,
    count(*) AS account_count,
    coalesce(sum(credit_limit), 0) AS total_limit,
    sum(greatest(balance, 0)) AS deposits,
    sum(greatest(-balance, 0)) AS debt,
    count(*) FILTER (balance < -credit_limit) AS over_limit_accounts
FROM (
    SELECT DISTINCT ON (month, account_id) *
    FROM report_months
    JOIN cleaned_account_images ON _ingested_at < month_end
    ORDER BY _ingested_at DESC
)
GROUP BY ALL
