-- Current row per session id, latest load winning.
SELECT session_id, user_id, event_timestamp, channel, campaign, device, page_visited, session_duration_seconds, loaded_at
FROM (SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY loaded_at DESC, user_id ASC NULLS LAST, event_timestamp ASC NULLS LAST, channel ASC NULLS LAST, campaign ASC NULLS LAST, device ASC NULLS LAST, page_visited ASC NULLS LAST, session_duration_seconds ASC NULLS LAST) AS rn
      FROM raw_events WHERE session_id IS NOT NULL) t
WHERE rn = 1
