-- Staged session-current touches after the whole stream.
WITH cur AS (
    SELECT session_id, user_id, event_timestamp, channel, campaign, device, page_visited, session_duration_seconds, loaded_at
    FROM (SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY loaded_at DESC, user_id ASC NULLS LAST, event_timestamp ASC NULLS LAST, channel ASC NULLS LAST, campaign ASC NULLS LAST, device ASC NULLS LAST, page_visited ASC NULLS LAST, session_duration_seconds ASC NULLS LAST) AS rn
          FROM raw_events WHERE session_id IS NOT NULL) t
    WHERE rn = 1
),
stg_events AS (
    SELECT session_id, user_id, event_timestamp,
           lower(replace(trim(channel, ' '), 'İ', 'i̇')) AS channel,
           lower(replace(trim(campaign, ' '), 'İ', 'i̇')) AS campaign,
           lower(replace(trim(device, ' '), 'İ', 'i̇')) AS device,
           trim(page_visited, ' ') AS page_visited,
           session_duration_seconds,
           CAST(event_timestamp AS DATE) AS event_date,
           CAST(hour(event_timestamp) AS INTEGER) AS event_hour,
           CAST(dayofweek(event_timestamp) + 1 AS INTEGER) AS event_dow
    FROM cur
    WHERE session_id IS NOT NULL AND user_id IS NOT NULL AND event_timestamp IS NOT NULL
)
SELECT * FROM stg_events
