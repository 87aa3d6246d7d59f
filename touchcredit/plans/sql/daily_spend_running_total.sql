-- Daily and cumulative spend per series.
WITH stg_spend AS (
    SELECT spend_date, lower(replace(trim(channel, ' '), 'İ', 'i̇')) AS channel, lower(replace(trim(campaign, ' '), 'İ', 'i̇')) AS campaign, spend_usd, impressions,
           CASE WHEN impressions > 0 THEN (CAST(CAST(CASE WHEN (spend_usd / CAST(impressions AS DOUBLE) * 1000) < 0 THEN -floor(abs(spend_usd / CAST(impressions AS DOUBLE) * 1000) * 100 + 0.5 + 1e-6) ELSE floor(abs(spend_usd / CAST(impressions AS DOUBLE) * 1000) * 100 + 0.5 + 1e-6) END AS BIGINT) AS DOUBLE) / CAST(100 AS DOUBLE)) END AS cpm
    FROM ad_spend
    WHERE spend_usd > 0
),
d AS (SELECT channel, campaign, spend_date, sum(CAST(spend_usd AS DECIMAL(38, 6))) AS sp FROM stg_spend WHERE spend_date IS NOT NULL GROUP BY ALL)
SELECT channel, campaign, spend_date, CAST(sp AS DOUBLE) AS daily_spend,
       CAST(sum(sp) OVER (PARTITION BY channel, campaign ORDER BY spend_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS cumulative_spend
FROM d
