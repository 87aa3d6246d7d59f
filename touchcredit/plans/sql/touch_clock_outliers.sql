-- Touches with impossible event times.
SELECT session_id, user_id, event_timestamp, loaded_at,
       CASE WHEN event_timestamp < TIMESTAMP '2023-01-01 00:00:00' THEN 'too_early' ELSE 'after_load' END AS reason
FROM raw_events
WHERE event_timestamp IS NOT NULL AND (event_timestamp < TIMESTAMP '2023-01-01 00:00:00' OR event_timestamp > loaded_at)
