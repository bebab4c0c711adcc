SELECT account_id, customer_id, account_type, currency_code, created_at FROM stg_accounts
