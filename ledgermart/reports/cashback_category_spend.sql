WITH standing AS (
    SELECT customer_id, month, last(details_payload ORDER BY event_timestamp, event_id) AS details
    FROM customer_events
    WHERE event_type = 'cashback_selection_updated'
    GROUP BY ALL
), choices AS (
    SELECT DISTINCT customer_id, month, choice ->> '$' AS category
    FROM (SELECT *, unnest(json_extract(details, '$.selectedCategories[*]')) AS choice FROM standing)
    WHERE json_type(choice) = 'VARCHAR'
)
SELECT customer_id, month, category, count(p.spend_uah) AS purchase_count, coalesce(sum(p.spend_uah), 0) AS spend_uah
FROM choices
LEFT JOIN purchases p USING (customer_id, month, category)
GROUP BY ALL
