SELECT *, type_matches * merchant_matches * rate_matches AS joined_rows
FROM (
    SELECT
        transaction_id,
        (SELECT count(*) FROM dim_transaction_type d WHERE d.transaction_type = f.transaction_type) AS type_matches,
        (
            SELECT greatest(count(DISTINCT (m.merchant_name, d.mcc_category_description)), 1)
            FROM dim_merchant m
            LEFT JOIN stg_mcc_directory d USING (mcc)
            WHERE m.mcc = f.mcc
        ) AS merchant_matches,
        (
            SELECT greatest(count(*), 1)
            FROM stg_currency_rates r
            WHERE r.currency_code = f.currency_code AND r.rate_date = f.transaction_date_key
        ) AS rate_matches
    FROM fact_transactions f
)
