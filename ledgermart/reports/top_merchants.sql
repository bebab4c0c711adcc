SELECT
    month,
    category,
    row_number() OVER (PARTITION BY month, category ORDER BY sum(p.spend_uah) DESC, merchant_name)::INTEGER AS rank,
    merchant_name,
    count(*) AS purchase_count,
    sum(p.spend_uah) AS spend_uah,
    sum(p.spend_uah)::DOUBLE / sum(sum(p.spend_uah)) OVER (PARTITION BY month, category)::DOUBLE AS spend_share
FROM purchases p
WHERE category IS NOT NULL AND merchant_name <> ''
GROUP BY month, category, merchant_name
QUALIFY rank <= 10
