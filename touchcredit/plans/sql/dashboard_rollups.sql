-- Buyers, revenue, spend and ratios by period and detail.
WITH p AS (SELECT unnest(['day', 'week', 'month', 'all']) AS period),
d AS (SELECT unnest(['total', 'channel', 'campaign']) AS detail),
both_sides AS (
    SELECT event_date AS day, channel, campaign, user_id, credit_first_touch AS r1, credit_last_touch AS r2, credit_linear AS r3,
           credit_time_decay AS r4, credit_u_shaped AS r5, 0 AS spend, 0 AS impressions FROM ({touch_credit})
    UNION ALL SELECT spend_date, channel, campaign, NULL, 0, 0, 0, 0, 0, spend_usd, impressions FROM ({stage_ad_spend})),
levels AS (SELECT period, CASE WHEN period <> 'all' THEN CAST(date_trunc(CASE period WHEN 'all' THEN 'day' ELSE period END, day) AS DATE) END AS period_start,
                  detail, CASE WHEN detail <> 'total' THEN channel END AS channel, CASE WHEN detail = 'campaign' THEN campaign END AS campaign,
                  COLUMNS('user_id|r[1-5]|spend|impressions')
           FROM both_sides, p, d WHERE day IS NOT NULL OR period = 'all'),
t AS (SELECT period, period_start, detail, channel, campaign, count(DISTINCT user_id) AS converted_users, round(sum(spend), 6) AS total_spend,
             CAST(coalesce(sum(impressions), 0) AS BIGINT) AS total_impressions, round(sum(r1), 2) AS revenue_first_touch,
             round(sum(r2), 2) AS revenue_last_touch, round(sum(r3), 2) AS revenue_linear, round(sum(r4), 2) AS revenue_time_decay,
             round(sum(r5), 2) AS revenue_u_shaped
      FROM levels GROUP BY ALL),
q AS (SELECT *, CASE WHEN total_spend > 0 THEN total_spend END AS s FROM t)
SELECT * EXCLUDE (s),
       sign(revenue_first_touch) * floor(abs(revenue_first_touch / s) * 100 + 0.5 + 1e-6) / 100 AS roas_first_touch,
       sign(revenue_last_touch) * floor(abs(revenue_last_touch / s) * 100 + 0.5 + 1e-6) / 100 AS roas_last_touch,
       sign(revenue_linear) * floor(abs(revenue_linear / s) * 100 + 0.5 + 1e-6) / 100 AS roas_linear,
       sign(revenue_time_decay) * floor(abs(revenue_time_decay / s) * 100 + 0.5 + 1e-6) / 100 AS roas_time_decay,
       sign(revenue_u_shaped) * floor(abs(revenue_u_shaped / s) * 100 + 0.5 + 1e-6) / 100 AS roas_u_shaped,
       CASE WHEN total_impressions > 0 THEN floor(total_spend / total_impressions * 1000 * 100 + 0.5 + 1e-6) / 100 END AS cpm,
       CASE WHEN converted_users > 0 THEN floor(total_spend / converted_users * 100 + 0.5 + 1e-6) / 100 END AS cpa_linear
FROM q
