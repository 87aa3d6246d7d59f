-- Time-decay revenue per channel for several half-lives.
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
),
raw_w AS (
    SELECT *,
           pow(CAST(2 AS DOUBLE), -CAST((epoch_us(conversion_timestamp) - epoch_us(event_timestamp)) // 86400000000 AS DOUBLE) / CAST(1.0 AS DOUBLE)) AS raw_h1,
           pow(CAST(2 AS DOUBLE), -CAST((epoch_us(conversion_timestamp) - epoch_us(event_timestamp)) // 86400000000 AS DOUBLE) / CAST(3.0 AS DOUBLE)) AS raw_h3,
           pow(CAST(2 AS DOUBLE), -CAST((epoch_us(conversion_timestamp) - epoch_us(event_timestamp)) // 86400000000 AS DOUBLE) / CAST(7.0 AS DOUBLE)) AS raw_h7,
           pow(CAST(2 AS DOUBLE), -CAST((epoch_us(conversion_timestamp) - epoch_us(event_timestamp)) // 86400000000 AS DOUBLE) / CAST(14.0 AS DOUBLE)) AS raw_h14,
           pow(CAST(2 AS DOUBLE), -CAST((epoch_us(conversion_timestamp) - epoch_us(event_timestamp)) // 86400000000 AS DOUBLE) / CAST(30.0 AS DOUBLE)) AS raw_h30
    FROM journeys
),
normed AS (
    SELECT *,
           sum(raw_h1) OVER (PARTITION BY user_id) AS total_h1,
           sum(raw_h3) OVER (PARTITION BY user_id) AS total_h3,
           sum(raw_h7) OVER (PARTITION BY user_id) AS total_h7,
           sum(raw_h14) OVER (PARTITION BY user_id) AS total_h14,
           sum(raw_h30) OVER (PARTITION BY user_id) AS total_h30
    FROM raw_w
),
credited AS (
    SELECT *,
           CAST(CASE WHEN (order_value * (CASE WHEN total_h1 > 0 THEN raw_h1 / total_h1 ELSE 0.0 END)) < 0 THEN -floor(abs(order_value * (CASE WHEN total_h1 > 0 THEN raw_h1 / total_h1 ELSE 0.0 END)) * 100 + 0.5 + 1e-6) ELSE floor(abs(order_value * (CASE WHEN total_h1 > 0 THEN raw_h1 / total_h1 ELSE 0.0 END)) * 100 + 0.5 + 1e-6) END AS BIGINT) AS c_h1,
           CAST(CASE WHEN (order_value * (CASE WHEN total_h3 > 0 THEN raw_h3 / total_h3 ELSE 0.0 END)) < 0 THEN -floor(abs(order_value * (CASE WHEN total_h3 > 0 THEN raw_h3 / total_h3 ELSE 0.0 END)) * 100 + 0.5 + 1e-6) ELSE floor(abs(order_value * (CASE WHEN total_h3 > 0 THEN raw_h3 / total_h3 ELSE 0.0 END)) * 100 + 0.5 + 1e-6) END AS BIGINT) AS c_h3,
           CAST(CASE WHEN (order_value * (CASE WHEN total_h7 > 0 THEN raw_h7 / total_h7 ELSE 0.0 END)) < 0 THEN -floor(abs(order_value * (CASE WHEN total_h7 > 0 THEN raw_h7 / total_h7 ELSE 0.0 END)) * 100 + 0.5 + 1e-6) ELSE floor(abs(order_value * (CASE WHEN total_h7 > 0 THEN raw_h7 / total_h7 ELSE 0.0 END)) * 100 + 0.5 + 1e-6) END AS BIGINT) AS c_h7,
           CAST(CASE WHEN (order_value * (CASE WHEN total_h14 > 0 THEN raw_h14 / total_h14 ELSE 0.0 END)) < 0 THEN -floor(abs(order_value * (CASE WHEN total_h14 > 0 THEN raw_h14 / total_h14 ELSE 0.0 END)) * 100 + 0.5 + 1e-6) ELSE floor(abs(order_value * (CASE WHEN total_h14 > 0 THEN raw_h14 / total_h14 ELSE 0.0 END)) * 100 + 0.5 + 1e-6) END AS BIGINT) AS c_h14,
           CAST(CASE WHEN (order_value * (CASE WHEN total_h30 > 0 THEN raw_h30 / total_h30 ELSE 0.0 END)) < 0 THEN -floor(abs(order_value * (CASE WHEN total_h30 > 0 THEN raw_h30 / total_h30 ELSE 0.0 END)) * 100 + 0.5 + 1e-6) ELSE floor(abs(order_value * (CASE WHEN total_h30 > 0 THEN raw_h30 / total_h30 ELSE 0.0 END)) * 100 + 0.5 + 1e-6) END AS BIGINT) AS c_h30
    FROM normed
),
pc AS (SELECT channel, sum(c_h1) AS h1, sum(c_h3) AS h3, sum(c_h7) AS h7, sum(c_h14) AS h14, sum(c_h30) AS h30 FROM credited GROUP BY channel)
SELECT CAST(1 AS INTEGER) AS half_life_days, channel, CAST(h1 AS DOUBLE) / CAST(100 AS DOUBLE) AS revenue FROM pc
UNION ALL SELECT CAST(3 AS INTEGER) AS half_life_days, channel, CAST(h3 AS DOUBLE) / CAST(100 AS DOUBLE) AS revenue FROM pc
UNION ALL SELECT CAST(7 AS INTEGER) AS half_life_days, channel, CAST(h7 AS DOUBLE) / CAST(100 AS DOUBLE) AS revenue FROM pc
UNION ALL SELECT CAST(14 AS INTEGER) AS half_life_days, channel, CAST(h14 AS DOUBLE) / CAST(100 AS DOUBLE) AS revenue FROM pc
UNION ALL SELECT CAST(30 AS INTEGER) AS half_life_days, channel, CAST(h30 AS DOUBLE) / CAST(100 AS DOUBLE) AS revenue FROM pc
