SELECT DISTINCT ON (event_id) * EXCLUDE (time_text, event_payload)
FROM parsed_messages
WHERE event_id IS NOT NULL
ORDER BY _ingested_at, event_payload, _source_system
