SELECT
    transaction_id,
    coalesce(arg_min(label, precedence), 'Other') AS transaction_type,
    if(regexp_matches(lower(description), 'perekaz|popovnennya|povernennya'), 'Credit', 'Debit') AS transaction_category
FROM stg_transactions
LEFT JOIN classification_rules ON lower(description) LIKE pattern
GROUP BY transaction_id, description
