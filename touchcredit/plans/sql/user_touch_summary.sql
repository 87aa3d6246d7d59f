-- One profile row per user.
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
),
f AS (SELECT user_id, channel,
           row_number() OVER (PARTITION BY user_id ORDER BY event_timestamp ASC NULLS LAST, session_id ASC NULLS LAST, channel ASC NULLS LAST, campaign ASC NULLS LAST) AS rn_first,
           row_number() OVER (PARTITION BY user_id ORDER BY event_timestamp DESC NULLS FIRST, session_id DESC NULLS FIRST, channel DESC NULLS FIRST, campaign DESC NULLS FIRST) AS rn_last
    FROM stg_events),
a AS (SELECT user_id, count(*) AS touches, count(DISTINCT channel) AS distinct_channels,
           min(event_timestamp) AS first_touch_at, max(event_timestamp) AS last_touch_at
    FROM stg_events GROUP BY user_id),
o AS (SELECT user_id, count(*) AS orders, CAST(sum(CAST(order_value AS DECIMAL(38, 6))) AS DOUBLE) AS order_value FROM stg_conversions GROUP BY user_id)
SELECT a.user_id, CAST(a.touches AS BIGINT) AS touches, CAST(a.distinct_channels AS BIGINT) AS distinct_channels,
       a.first_touch_at, a.last_touch_at, fc.channel AS first_channel, lc.channel AS last_channel,
       CAST(coalesce(o.orders, 0) AS BIGINT) AS orders, o.order_value
FROM a
JOIN f fc ON fc.user_id = a.user_id AND fc.rn_first = 1
JOIN f lc ON lc.user_id = a.user_id AND lc.rn_last = 1
LEFT JOIN o ON o.user_id = a.user_id
