-- Spend-efficiency report: revenue against spend per date, channel and campaign.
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
stg_spend AS (
    SELECT spend_date, lower(replace(trim(channel, ' '), 'İ', 'i̇')) AS channel, lower(replace(trim(campaign, ' '), 'İ', 'i̇')) AS campaign, spend_usd, impressions,
           CASE WHEN impressions > 0 THEN (CAST(CAST(CASE WHEN (spend_usd / CAST(impressions AS DOUBLE) * 1000) < 0 THEN -floor(abs(spend_usd / CAST(impressions AS DOUBLE) * 1000) * 100 + 0.5 + 1e-6) ELSE floor(abs(spend_usd / CAST(impressions AS DOUBLE) * 1000) * 100 + 0.5 + 1e-6) END AS BIGINT) AS DOUBLE) / CAST(100 AS DOUBLE)) END AS cpm
    FROM ad_spend
    WHERE spend_usd > 0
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
revenue AS (
SELECT event_date, channel, campaign,
       CAST(count(DISTINCT user_id) AS BIGINT) AS converted_users,
       CAST(sum(c_first_touch) AS DOUBLE) / CAST(100 AS DOUBLE) AS revenue_first_touch,
       CAST(sum(c_last_touch) AS DOUBLE) / CAST(100 AS DOUBLE) AS revenue_last_touch,
       CAST(sum(c_linear) AS DOUBLE) / CAST(100 AS DOUBLE) AS revenue_linear,
       CAST(sum(c_time_decay) AS DOUBLE) / CAST(100 AS DOUBLE) AS revenue_time_decay,
       CAST(sum(c_u_shaped) AS DOUBLE) / CAST(100 AS DOUBLE) AS revenue_u_shaped
FROM credited
GROUP BY event_date, channel, campaign
),
spend AS (
    SELECT spend_date, channel, campaign,
           CAST(sum(CAST(spend_usd AS DECIMAL(38, 6))) AS DOUBLE) AS total_spend,
           CAST(sum(impressions) AS BIGINT) AS total_impressions
    FROM stg_spend
    GROUP BY spend_date, channel, campaign
),
joined AS (
    SELECT coalesce(r.event_date, s.spend_date) AS report_date,
           coalesce(r.channel, s.channel) AS channel,
           coalesce(r.campaign, s.campaign) AS campaign,
           r.converted_users,
           coalesce(s.total_spend, 0.0) AS total_spend,
           CAST(coalesce(s.total_impressions, 0) AS BIGINT) AS total_impressions,
           coalesce(r.revenue_first_touch, 0.0) AS revenue_first_touch,
           coalesce(r.revenue_last_touch, 0.0) AS revenue_last_touch,
           coalesce(r.revenue_linear, 0.0) AS revenue_linear,
           coalesce(r.revenue_time_decay, 0.0) AS revenue_time_decay,
           coalesce(r.revenue_u_shaped, 0.0) AS revenue_u_shaped
    FROM revenue r
    FULL OUTER JOIN spend s
      ON r.event_date = s.spend_date AND r.channel = s.channel AND r.campaign = s.campaign
)
SELECT report_date, channel, campaign, converted_users, total_spend, total_impressions,
       revenue_first_touch, revenue_last_touch, revenue_linear, revenue_time_decay, revenue_u_shaped,
       CASE WHEN total_spend > 0 THEN (CAST(CAST(CASE WHEN (revenue_first_touch / total_spend) < 0 THEN -floor(abs(revenue_first_touch / total_spend) * 100 + 0.5 + 1e-6) ELSE floor(abs(revenue_first_touch / total_spend) * 100 + 0.5 + 1e-6) END AS BIGINT) AS DOUBLE) / CAST(100 AS DOUBLE)) END AS roas_first_touch,
       CASE WHEN total_spend > 0 THEN (CAST(CAST(CASE WHEN (revenue_last_touch / total_spend) < 0 THEN -floor(abs(revenue_last_touch / total_spend) * 100 + 0.5 + 1e-6) ELSE floor(abs(revenue_last_touch / total_spend) * 100 + 0.5 + 1e-6) END AS BIGINT) AS DOUBLE) / CAST(100 AS DOUBLE)) END AS roas_last_touch,
       CASE WHEN total_spend > 0 THEN (CAST(CAST(CASE WHEN (revenue_linear / total_spend) < 0 THEN -floor(abs(revenue_linear / total_spend) * 100 + 0.5 + 1e-6) ELSE floor(abs(revenue_linear / total_spend) * 100 + 0.5 + 1e-6) END AS BIGINT) AS DOUBLE) / CAST(100 AS DOUBLE)) END AS roas_linear,
       CASE WHEN total_spend > 0 THEN (CAST(CAST(CASE WHEN (revenue_time_decay / total_spend) < 0 THEN -floor(abs(revenue_time_decay / total_spend) * 100 + 0.5 + 1e-6) ELSE floor(abs(revenue_time_decay / total_spend) * 100 + 0.5 + 1e-6) END AS BIGINT) AS DOUBLE) / CAST(100 AS DOUBLE)) END AS roas_time_decay,
       CASE WHEN total_spend > 0 THEN (CAST(CAST(CASE WHEN (revenue_u_shaped / total_spend) < 0 THEN -floor(abs(revenue_u_shaped / total_spend) * 100 + 0.5 + 1e-6) ELSE floor(abs(revenue_u_shaped / total_spend) * 100 + 0.5 + 1e-6) END AS BIGINT) AS DOUBLE) / CAST(100 AS DOUBLE)) END AS roas_u_shaped,
       CASE WHEN total_impressions > 0 THEN (CAST(CAST(CASE WHEN (total_spend / CAST(total_impressions AS DOUBLE) * 1000) < 0 THEN -floor(abs(total_spend / CAST(total_impressions AS DOUBLE) * 1000) * 100 + 0.5 + 1e-6) ELSE floor(abs(total_spend / CAST(total_impressions AS DOUBLE) * 1000) * 100 + 0.5 + 1e-6) END AS BIGINT) AS DOUBLE) / CAST(100 AS DOUBLE)) END AS cpm,
       CASE WHEN converted_users > 0 THEN (CAST(CAST(CASE WHEN (total_spend / CAST(converted_users AS DOUBLE)) < 0 THEN -floor(abs(total_spend / CAST(converted_users AS DOUBLE)) * 100 + 0.5 + 1e-6) ELSE floor(abs(total_spend / CAST(converted_users AS DOUBLE)) * 100 + 0.5 + 1e-6) END AS BIGINT) AS DOUBLE) / CAST(100 AS DOUBLE)) END AS cpa_linear
FROM joined
ORDER BY report_date NULLS LAST, channel NULLS LAST, campaign NULLS LAST
