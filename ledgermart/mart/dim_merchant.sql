SELECT DISTINCT mcc, merchant_name, category
FROM extract_merchants
LEFT JOIN (
    SELECT mcc, first(mcc_category_description ORDER BY _ingested_at DESC, mcc_category_description DESC) AS category
    FROM stg_mcc_directory
    GROUP BY mcc
) USING (mcc)
