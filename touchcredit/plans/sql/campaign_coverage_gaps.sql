-- Pairs in spend but not touches, or in paid touches but not spend.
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
stg_spend AS (
    SELECT spend_date, lower(replace(trim(channel, ' '), 'İ', 'i̇')) AS channel, lower(replace(trim(campaign, ' '), 'İ', 'i̇')) AS campaign, spend_usd, impressions,
           CASE WHEN impressions > 0 THEN (CAST(CAST(CASE WHEN (spend_usd / CAST(impressions AS DOUBLE) * 1000) < 0 THEN -floor(abs(spend_usd / CAST(impressions AS DOUBLE) * 1000) * 100 + 0.5 + 1e-6) ELSE floor(abs(spend_usd / CAST(impressions AS DOUBLE) * 1000) * 100 + 0.5 + 1e-6) END AS BIGINT) AS DOUBLE) / CAST(100 AS DOUBLE)) END AS cpm
    FROM ad_spend
    WHERE spend_usd > 0
),
t AS (SELECT channel, campaign, count(*) AS touch_rows FROM stg_events GROUP BY channel, campaign),
s AS (SELECT channel, campaign, CAST(sum(CAST(spend_usd AS DECIMAL(38, 6))) AS DOUBLE) AS spend_usd FROM stg_spend GROUP BY channel, campaign),
paid AS (SELECT DISTINCT channel FROM stg_spend)
SELECT s.channel, s.campaign, false AS in_touches, true AS in_spend, CAST(0 AS BIGINT) AS touch_rows, s.spend_usd
FROM s WHERE NOT EXISTS (SELECT 1 FROM t WHERE t.channel IS NOT DISTINCT FROM s.channel AND t.campaign IS NOT DISTINCT FROM s.campaign)
UNION ALL
SELECT t.channel, t.campaign, true, false, CAST(t.touch_rows AS BIGINT), CAST(0 AS DOUBLE)
FROM t
WHERE EXISTS (SELECT 1 FROM paid p WHERE p.channel IS NOT DISTINCT FROM t.channel)
  AND NOT EXISTS (SELECT 1 FROM s WHERE s.channel IS NOT DISTINCT FROM t.channel AND s.campaign IS NOT DISTINCT FROM t.campaign)
