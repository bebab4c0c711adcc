SELECT * EXCLUDE (time_text, event_payload) FROM parsed_messages
