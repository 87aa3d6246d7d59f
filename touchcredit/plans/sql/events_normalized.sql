-- Valid touches with normalized text columns.
SELECT session_id, user_id, event_timestamp, lower(replace(trim(channel, ' '), 'İ', 'i̇')) AS channel, lower(replace(trim(campaign, ' '), 'İ', 'i̇')) AS campaign,
       lower(replace(trim(device, ' '), 'İ', 'i̇')) AS device, trim(page_visited, ' ') AS page_visited, session_duration_seconds, loaded_at
FROM raw_events WHERE session_id IS NOT NULL AND user_id IS NOT NULL AND event_timestamp IS NOT NULL
