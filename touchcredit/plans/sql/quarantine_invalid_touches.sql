-- Raw touches staging rejects, with the first reason.
SELECT *, CASE WHEN session_id IS NULL THEN 'missing_session_id'
                 WHEN user_id IS NULL THEN 'missing_user_id'
                 ELSE 'missing_event_timestamp' END AS reason
FROM raw_events WHERE session_id IS NULL OR user_id IS NULL OR event_timestamp IS NULL
