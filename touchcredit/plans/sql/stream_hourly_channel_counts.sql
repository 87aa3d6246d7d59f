-- Hourly counts of first deliveries at most 48 hours late.
WITH f AS (
    SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY loaded_at ASC, user_id ASC NULLS LAST, event_timestamp ASC NULLS LAST, channel ASC NULLS LAST, campaign ASC NULLS LAST, device ASC NULLS LAST, page_visited ASC NULLS LAST, session_duration_seconds ASC NULLS LAST) AS rn
    FROM raw_events WHERE session_id IS NOT NULL
),
c AS (
    SELECT CAST(date_trunc('hour', event_timestamp) AS TIMESTAMP) AS window_start, lower(replace(trim(channel, ' '), 'İ', 'i̇')) AS channel, user_id
    FROM f
    WHERE rn = 1 AND user_id IS NOT NULL AND event_timestamp IS NOT NULL
      AND epoch_us(loaded_at) - epoch_us(event_timestamp) <= 172800000000
)
SELECT window_start, channel, CAST(count(*) AS BIGINT) AS touches, CAST(count(DISTINCT user_id) AS BIGINT) AS users
FROM c GROUP BY window_start, channel
