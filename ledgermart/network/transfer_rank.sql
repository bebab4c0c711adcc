WITH RECURSIVE nodes AS (
    SELECT customer_id, count(*) - count(sent) AS payer_count, count(sent) AS payee_count, sum(sent) AS all_sent
    FROM (
        SELECT payer_id AS customer_id, transfer_count AS sent FROM transfer_edges
        UNION ALL
        SELECT payee_id, NULL FROM transfer_edges
    )
    GROUP BY customer_id
), scores AS (
    SELECT customer_id, all_sent, 1 / count(*) OVER () AS score, 0 AS iteration FROM nodes
    UNION ALL
    SELECT
        customer_id,
        all_sent,
        0.85 * coalesce(received, 0)
            + (0.15 + 0.85 * sum(if(all_sent IS NULL, score, 0)) OVER ()) / count(*) OVER (),
        iteration + 1
    FROM scores
    LEFT JOIN (
        SELECT payee_id, sum(score * transfer_count / all_sent) AS received
        FROM transfer_edges
        JOIN scores ON customer_id = payer_id
        GROUP BY payee_id
    ) ON payee_id = customer_id
    WHERE iteration < 20
)
SELECT customer_id, score, payer_count, payee_count FROM scores JOIN nodes USING (customer_id) WHERE iteration = 20
