-- Staged channels outside the accepted list.
WITH stg_events AS (
    SELECT session_id, user_id, event_timestamp,
           lower(replace(trim(channel, ' '), 'İ', 'i̇')) AS channel,
           lower(replace(trim(campaign, ' '), 'İ', 'i̇')) AS campaign,
           lower(replace(trim(device, ' '), 'İ', 'i̇')) AS device,
           trim(page_visited, ' ') AS page_visited,
           session_duration_seconds,
           CAST(event_timestamp AS DATE) AS event_date,
           CAST(hour(event_timestamp) AS INTEGER) AS event_hour,
           CAST(dayofweek(event_timestamp) + 1 AS INTEGER) AS event_dow
    FROM raw_events
    WHERE session_id IS NOT NULL AND user_id IS NOT NULL AND event_timestamp IS NOT NULL
)
SELECT channel, CAST(count(*) AS BIGINT) AS n_rows FROM stg_events WHERE channel IS NOT NULL AND channel NOT IN ('paid_search', 'organic_search', 'email', 'social_media', 'direct', 'referral', 'paid_social') GROUP BY channel
