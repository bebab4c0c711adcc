SELECT mcc_code AS mcc, category_description AS mcc_category_description, _ingested_at FROM raw_mcc_codes
