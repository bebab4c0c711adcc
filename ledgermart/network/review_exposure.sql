WITH RECURSIVE reached (customer_id, hops, nearest_source) USING KEY (customer_id) AS (
    SELECT customer_id, 0, customer_id FROM stg_customers WHERE status = 'UNDER_REVIEW'
    UNION ALL
    SELECT payee_id, min(hops) + 1, min(nearest_source)
    FROM reached
    JOIN transfer_edges ON payer_id = customer_id
    WHERE payee_id NOT IN (SELECT customer_id FROM recurring.reached)
    GROUP BY payee_id
)
SELECT * FROM reached
