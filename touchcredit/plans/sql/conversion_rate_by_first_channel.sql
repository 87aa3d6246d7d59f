-- Conversion rate by first channel.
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
f AS (SELECT user_id, channel, row_number() OVER (PARTITION BY user_id ORDER BY event_timestamp ASC NULLS LAST, session_id ASC NULLS LAST, channel ASC NULLS LAST, campaign ASC NULLS LAST) AS rn FROM stg_events),
b AS (SELECT DISTINCT user_id FROM stg_conversions)
SELECT f.channel AS first_channel, CAST(count(*) AS BIGINT) AS users, CAST(count(b.user_id) AS BIGINT) AS buyers,
       CAST(count(b.user_id) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS conversion_rate
FROM f LEFT JOIN b ON f.user_id = b.user_id WHERE f.rn = 1 GROUP BY f.channel
