-- Journey rows: buyers' touches up to the order, numbered.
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
matched AS (
    SELECT e.*, c.conversion_timestamp, c.conversion_date, c.order_value
    FROM stg_events e
    JOIN stg_conversions c
      ON e.user_id = c.user_id AND e.event_timestamp <= c.conversion_timestamp
),
ranked AS (
    SELECT *,
           CAST(row_number() OVER (PARTITION BY user_id ORDER BY event_timestamp ASC NULLS LAST, session_id ASC NULLS LAST, channel ASC NULLS LAST, campaign ASC NULLS LAST, conversion_timestamp ASC NULLS LAST, order_value ASC NULLS LAST, device ASC NULLS LAST, page_visited ASC NULLS LAST, session_duration_seconds ASC NULLS LAST) AS BIGINT) AS touchpoint_position,
           CAST(count(*) OVER (PARTITION BY user_id) AS BIGINT) AS total_touchpoints
    FROM matched
),
journeys AS (
    SELECT session_id, user_id, event_timestamp, event_date, channel, campaign, device, page_visited,
           session_duration_seconds, conversion_timestamp, conversion_date, order_value,
           touchpoint_position, total_touchpoints,
           touchpoint_position = 1 AS is_first_touch,
           touchpoint_position = total_touchpoints AS is_last_touch,
           CASE WHEN touchpoint_position = 1 THEN 'first'
                WHEN touchpoint_position = total_touchpoints THEN 'last'
                ELSE 'middle' END AS touchpoint_type
    FROM ranked
)
SELECT * FROM journeys
