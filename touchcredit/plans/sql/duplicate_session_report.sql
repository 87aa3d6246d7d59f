-- Session ids delivered more than once.
SELECT session_id, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT (user_id, event_timestamp, channel, campaign, device, page_visited, session_duration_seconds)) AS BIGINT) AS n_versions,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM raw_events WHERE session_id IS NOT NULL
GROUP BY session_id HAVING count(*) > 1
