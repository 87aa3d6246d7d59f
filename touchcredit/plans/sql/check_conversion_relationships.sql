-- Staged conversions with no staged touch of their user.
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
),
stg_conversions AS (
    SELECT user_id, conversion_timestamp, CAST(conversion_timestamp AS DATE) AS conversion_date, order_value
    FROM conversions
    WHERE coalesce(converted, false) AND conversion_timestamp IS NOT NULL AND order_value IS NOT NULL
)
SELECT c.user_id, c.conversion_timestamp, c.order_value
FROM stg_conversions c
WHERE c.user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_events e WHERE e.user_id = c.user_id)
