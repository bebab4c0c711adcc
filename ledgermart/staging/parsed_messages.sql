-- Every raw app message with its event columns beside the payload.
SELECT
    json_value(message, '$.eventId') ->> '$' AS event_id,
    json_value(message, '$.customerId') ->> '$' AS customer_id,
    json_value(message, '$.eventType') ->> '$' AS event_type,
    json_value(message, '$.timestamp') ->> '$' AS time_text,
    try_cast(regexp_extract(
        time_text, '^ *(\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?) *$', 1
    ) AS TIMESTAMPTZ) AS event_timestamp,
    json_value(message, '$.details.device') ->> '$' AS device,
    json_value(message, '$.details.ipAddress') ->> '$' AS ip_address,
    json_value(message, '$.details.featureName') ->> '$' AS feature_name,
    json_normalize(message -> '$.details')::VARCHAR AS details_payload,
    _ingested_at,
    _source_system,
    event_payload
FROM (SELECT *, try_cast(event_payload AS JSON) AS message FROM raw_app_events)
