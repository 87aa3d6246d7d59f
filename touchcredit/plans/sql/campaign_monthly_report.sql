-- Monthly linear ROAS per channel and campaign.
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
    SELECT *
    FROM journeys
),
normed AS (
    SELECT *
    FROM raw_w
),
credited AS (
    SELECT *,
           CAST(CASE WHEN (order_value * (CAST(1 AS DOUBLE) / CAST(total_touchpoints AS DOUBLE))) < 0 THEN -floor(abs(order_value * (CAST(1 AS DOUBLE) / CAST(total_touchpoints AS DOUBLE))) * 100 + 0.5 + 1e-6) ELSE floor(abs(order_value * (CAST(1 AS DOUBLE) / CAST(total_touchpoints AS DOUBLE))) * 100 + 0.5 + 1e-6) END AS BIGINT) AS c_linear
    FROM normed
),
stg_spend AS (
    SELECT spend_date, lower(replace(trim(channel, ' '), 'İ', 'i̇')) AS channel, lower(replace(trim(campaign, ' '), 'İ', 'i̇')) AS campaign, spend_usd, impressions,
           CASE WHEN impressions > 0 THEN (CAST(CAST(CASE WHEN (spend_usd / CAST(impressions AS DOUBLE) * 1000) < 0 THEN -floor(abs(spend_usd / CAST(impressions AS DOUBLE) * 1000) * 100 + 0.5 + 1e-6) ELSE floor(abs(spend_usd / CAST(impressions AS DOUBLE) * 1000) * 100 + 0.5 + 1e-6) END AS BIGINT) AS DOUBLE) / CAST(100 AS DOUBLE)) END AS cpm
    FROM ad_spend
    WHERE spend_usd > 0
),
r AS (SELECT CAST(date_trunc('month', event_date) AS DATE) AS month, channel, campaign, sum(c_linear) AS c, count(DISTINCT user_id) AS users FROM credited GROUP BY ALL),
s AS (SELECT CAST(date_trunc('month', spend_date) AS DATE) AS month, channel, campaign, sum(CAST(spend_usd AS DECIMAL(38, 6))) AS sp FROM stg_spend WHERE spend_date IS NOT NULL GROUP BY ALL),
j AS (SELECT CASE WHEN r.users IS NOT NULL THEN r.month ELSE s.month END AS month,
           CASE WHEN r.users IS NOT NULL THEN r.channel ELSE s.channel END AS channel,
           CASE WHEN r.users IS NOT NULL THEN r.campaign ELSE s.campaign END AS campaign,
           CAST(r.users AS BIGINT) AS converted_users,
           CAST(coalesce(r.c, 0) AS DOUBLE) / CAST(100 AS DOUBLE) AS revenue_linear,
           CAST(coalesce(s.sp, 0) AS DOUBLE) AS total_spend
    FROM r FULL OUTER JOIN s ON r.month IS NOT DISTINCT FROM s.month AND r.channel IS NOT DISTINCT FROM s.channel AND r.campaign IS NOT DISTINCT FROM s.campaign)
SELECT *, CASE WHEN total_spend > 0 THEN (CAST(CAST(CASE WHEN (revenue_linear / total_spend) < 0 THEN -floor(abs(revenue_linear / total_spend) * 100 + 0.5 + 1e-6) ELSE floor(abs(revenue_linear / total_spend) * 100 + 0.5 + 1e-6) END AS BIGINT) AS DOUBLE) / CAST(100 AS DOUBLE)) END AS roas_linear FROM j
