-- One journey per order.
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
o AS (SELECT DISTINCT user_id, conversion_timestamp, order_value FROM stg_conversions),
os AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY conversion_timestamp, order_value) AS order_seq,
           lag(conversion_timestamp) OVER (PARTITION BY user_id ORDER BY conversion_timestamp, order_value) AS prev
    FROM o),
m AS (SELECT e.*, os.order_seq, os.conversion_timestamp, os.order_value
    FROM stg_events e JOIN os ON e.user_id = os.user_id AND e.event_timestamp <= os.conversion_timestamp
     AND (os.prev IS NULL OR e.event_timestamp > os.prev)),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id, order_seq ORDER BY event_timestamp ASC NULLS LAST, session_id ASC NULLS LAST, channel ASC NULLS LAST, campaign ASC NULLS LAST, conversion_timestamp ASC NULLS LAST, order_value ASC NULLS LAST, device ASC NULLS LAST, page_visited ASC NULLS LAST, session_duration_seconds ASC NULLS LAST) AS pos,
           count(*) OVER (PARTITION BY user_id, order_seq) AS n
    FROM m)
SELECT user_id, CAST(order_seq AS BIGINT) AS order_seq, CAST(pos AS BIGINT) AS touchpoint_position, session_id, event_timestamp,
       channel, campaign, conversion_timestamp, order_value, CAST(n AS BIGINT) AS total_touchpoints
FROM r
