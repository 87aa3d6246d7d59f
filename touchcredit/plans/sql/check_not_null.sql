-- Raw touches missing a session id.
SELECT * FROM raw_events WHERE session_id IS NULL
