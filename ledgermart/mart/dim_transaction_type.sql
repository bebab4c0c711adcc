SELECT DISTINCT transaction_type, transaction_category FROM classify_transactions
