-- Buyers' touches after the order, per channel.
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
flagged AS (SELECT e.session_id, e.user_id, e.event_timestamp, e.channel, e.campaign, c.conversion_timestamp, c.order_value,
           c.user_id IS NOT NULL AS is_converted_user
    FROM stg_events e LEFT JOIN stg_conversions c ON e.user_id = c.user_id AND e.event_timestamp <= c.conversion_timestamp),
b AS (SELECT DISTINCT user_id FROM stg_conversions)
SELECT f.channel, CAST(count(*) AS BIGINT) AS touches, CAST(count(DISTINCT f.user_id) AS BIGINT) AS buyers FROM flagged f JOIN b ON f.user_id = b.user_id WHERE NOT f.is_converted_user GROUP BY f.channel
