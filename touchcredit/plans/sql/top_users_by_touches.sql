-- Hundred users with most touches.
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
u AS (SELECT user_id, count(*) AS touches, count(DISTINCT session_id) AS ds,
           min(event_timestamp) AS f, max(event_timestamp) AS l FROM stg_events GROUP BY user_id),
t AS (SELECT count(*) AS n FROM stg_events)
SELECT CAST(row_number() OVER (ORDER BY touches DESC, user_id ASC) AS INTEGER) AS user_rank, user_id,
       CAST(touches AS BIGINT) AS touches, CAST(ds AS BIGINT) AS distinct_sessions,
       CAST(touches AS DOUBLE) / CAST(n AS DOUBLE) AS share, f AS first_touch_at, l AS last_touch_at
FROM u, t ORDER BY touches DESC, user_id ASC LIMIT 100
