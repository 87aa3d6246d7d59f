-- Share of staged order value each model credits.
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
           pow(CAST(2 AS DOUBLE), -CAST((epoch_us(conversion_timestamp) - epoch_us(event_timestamp)) // 86400000000 AS DOUBLE) / CAST(7.0 AS DOUBLE)) AS raw_time_decay
    FROM journeys
),
normed AS (
    SELECT *,
           sum(raw_time_decay) OVER (PARTITION BY user_id) AS total_time_decay
    FROM raw_w
),
credited AS (
    SELECT *,
           CAST(CASE WHEN (order_value * (CASE WHEN touchpoint_position = 1 THEN 1.0 ELSE 0.0 END)) < 0 THEN -floor(abs(order_value * (CASE WHEN touchpoint_position = 1 THEN 1.0 ELSE 0.0 END)) * 100 + 0.5 + 1e-6) ELSE floor(abs(order_value * (CASE WHEN touchpoint_position = 1 THEN 1.0 ELSE 0.0 END)) * 100 + 0.5 + 1e-6) END AS BIGINT) AS c_first_touch,
           CAST(CASE WHEN (order_value * (CASE WHEN touchpoint_position = total_touchpoints THEN 1.0 ELSE 0.0 END)) < 0 THEN -floor(abs(order_value * (CASE WHEN touchpoint_position = total_touchpoints THEN 1.0 ELSE 0.0 END)) * 100 + 0.5 + 1e-6) ELSE floor(abs(order_value * (CASE WHEN touchpoint_position = total_touchpoints THEN 1.0 ELSE 0.0 END)) * 100 + 0.5 + 1e-6) END AS BIGINT) AS c_last_touch,
           CAST(CASE WHEN (order_value * (CAST(1 AS DOUBLE) / CAST(total_touchpoints AS DOUBLE))) < 0 THEN -floor(abs(order_value * (CAST(1 AS DOUBLE) / CAST(total_touchpoints AS DOUBLE))) * 100 + 0.5 + 1e-6) ELSE floor(abs(order_value * (CAST(1 AS DOUBLE) / CAST(total_touchpoints AS DOUBLE))) * 100 + 0.5 + 1e-6) END AS BIGINT) AS c_linear,
           CAST(CASE WHEN (order_value * (CASE WHEN total_time_decay > 0 THEN raw_time_decay / total_time_decay ELSE 0.0 END)) < 0 THEN -floor(abs(order_value * (CASE WHEN total_time_decay > 0 THEN raw_time_decay / total_time_decay ELSE 0.0 END)) * 100 + 0.5 + 1e-6) ELSE floor(abs(order_value * (CASE WHEN total_time_decay > 0 THEN raw_time_decay / total_time_decay ELSE 0.0 END)) * 100 + 0.5 + 1e-6) END AS BIGINT) AS c_time_decay,
           CAST(CASE WHEN (order_value * (CASE WHEN total_touchpoints = 1 THEN 1.0 WHEN touchpoint_position = 1 THEN 0.4 WHEN touchpoint_position = total_touchpoints THEN 0.4 ELSE CAST(0.2 AS DOUBLE) / CAST(greatest(total_touchpoints - 2, 1) AS DOUBLE) END)) < 0 THEN -floor(abs(order_value * (CASE WHEN total_touchpoints = 1 THEN 1.0 WHEN touchpoint_position = 1 THEN 0.4 WHEN touchpoint_position = total_touchpoints THEN 0.4 ELSE CAST(0.2 AS DOUBLE) / CAST(greatest(total_touchpoints - 2, 1) AS DOUBLE) END)) * 100 + 0.5 + 1e-6) ELSE floor(abs(order_value * (CASE WHEN total_touchpoints = 1 THEN 1.0 WHEN touchpoint_position = 1 THEN 0.4 WHEN touchpoint_position = total_touchpoints THEN 0.4 ELSE CAST(0.2 AS DOUBLE) / CAST(greatest(total_touchpoints - 2, 1) AS DOUBLE) END)) * 100 + 0.5 + 1e-6) END AS BIGINT) AS c_u_shaped
    FROM normed
),
cr AS (SELECT sum(c_first_touch) AS first_touch, sum(c_last_touch) AS last_touch, sum(c_linear) AS linear, sum(c_time_decay) AS time_decay, sum(c_u_shaped) AS u_shaped FROM credited),
st AS (SELECT CAST(sum(CAST(order_value AS DECIMAL(38, 6))) AS DOUBLE) AS v FROM stg_conversions),
u AS (SELECT 'first_touch' AS model, CAST(coalesce(first_touch, 0) AS DOUBLE) / CAST(100 AS DOUBLE) AS credited_revenue, v AS staged_order_value FROM cr, st
UNION ALL SELECT 'last_touch' AS model, CAST(coalesce(last_touch, 0) AS DOUBLE) / CAST(100 AS DOUBLE) AS credited_revenue, v AS staged_order_value FROM cr, st
UNION ALL SELECT 'linear' AS model, CAST(coalesce(linear, 0) AS DOUBLE) / CAST(100 AS DOUBLE) AS credited_revenue, v AS staged_order_value FROM cr, st
UNION ALL SELECT 'time_decay' AS model, CAST(coalesce(time_decay, 0) AS DOUBLE) / CAST(100 AS DOUBLE) AS credited_revenue, v AS staged_order_value FROM cr, st
UNION ALL SELECT 'u_shaped' AS model, CAST(coalesce(u_shaped, 0) AS DOUBLE) / CAST(100 AS DOUBLE) AS credited_revenue, v AS staged_order_value FROM cr, st)
SELECT model, credited_revenue, staged_order_value, CASE WHEN staged_order_value <> 0 THEN credited_revenue / staged_order_value END AS coverage FROM u
