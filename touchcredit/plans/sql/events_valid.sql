-- Touches with session, user and time present.
SELECT * FROM raw_events WHERE session_id IS NOT NULL AND user_id IS NOT NULL AND event_timestamp IS NOT NULL
