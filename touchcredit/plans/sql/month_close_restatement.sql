-- Linear revenue per month and channel as known at the month's close and now.
WITH p AS (
    SELECT e.user_id, CAST(date_trunc('month', e.event_timestamp) AS DATE) AS month, lower(replace(trim(channel, ' '), 'İ', 'i̇')) AS channel,
           order_value AS v, greatest(loaded_at, conversion_timestamp) AS known
    FROM raw_events e JOIN conversions o ON e.user_id = o.user_id AND e.event_timestamp <= o.conversion_timestamp
    WHERE session_id IS NOT NULL AND converted AND order_value IS NOT NULL),
now AS (SELECT *, v / count(*) OVER (PARTITION BY user_id) AS x FROM p),
closes AS (SELECT DISTINCT month AS closing FROM p),
then_known AS (SELECT *, v / count(*) OVER (PARTITION BY closing, user_id) AS x FROM closes JOIN p ON known < closing + INTERVAL 1 MONTH),
a AS (SELECT month, channel, sum(sign(x) * floor(abs(x) * 100 + 0.5 + 1e-6)) / 100 AS r FROM now GROUP BY ALL),
b AS (SELECT month, channel, sum(sign(x) * floor(abs(x) * 100 + 0.5 + 1e-6)) / 100 AS r FROM then_known WHERE month = closing GROUP BY ALL)
SELECT a.month, a.channel, coalesce(b.r, 0) AS revenue_at_close, a.r AS revenue_now, a.r - coalesce(b.r, 0) AS restated
FROM a LEFT JOIN b ON a.month = b.month AND a.channel IS NOT DISTINCT FROM b.channel
