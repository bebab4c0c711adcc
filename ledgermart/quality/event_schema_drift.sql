SELECT
    event_type,
    member.key AS detail_key,
    CASE
        WHEN member.type = 'VARCHAR' THEN 'string'
        WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(member.type)
    END AS json_type,
    count(*) AS message_count,
    min(_ingested_at) AS first_seen,
    max(_ingested_at) AS last_seen
FROM stg_app_events, json_each(details_payload) AS member
WHERE starts_with(details_payload, '{')
GROUP BY ALL
