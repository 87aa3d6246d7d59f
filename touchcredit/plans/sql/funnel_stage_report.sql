-- Users and buyers per funnel stage reached and channel.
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
p AS (SELECT lower(replace(trim(split_part(page_visited, '?', 1), ' '), 'İ', 'i̇')) AS path, channel, user_id FROM stg_events),
r AS (SELECT DISTINCT CASE WHEN path IS NULL THEN NULL
                WHEN NOT starts_with(path, '/') THEN 'awareness'
                WHEN split_part(path, '/', 2) IN ('order', 'orders', 'checkout', 'thank-you') THEN 'purchase'
                WHEN split_part(path, '/', 2) IN ('basket', 'cart', 'register', 'signup') THEN 'intent'
                WHEN split_part(path, '/', 2) IN ('shop', 'plans', 'pricing', 'product', 'products', 'help') THEN 'consideration'
                ELSE 'awareness' END AS stage, channel, user_id FROM p),
b AS (SELECT DISTINCT user_id FROM stg_conversions)
SELECT r.stage, CAST(list_position(['awareness', 'consideration', 'intent', 'purchase'], r.stage) AS INTEGER) AS stage_order,
       r.channel, CAST(count(*) AS BIGINT) AS users, CAST(count(b.user_id) AS BIGINT) AS buyers,
       CAST(count(b.user_id) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS conversion_rate
FROM r LEFT JOIN b ON r.user_id = b.user_id
GROUP BY r.stage, r.channel
