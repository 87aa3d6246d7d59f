-- Staged spend lines read back from the stored table.
WITH stg_spend AS (
    SELECT spend_date, lower(replace(trim(channel, ' '), 'İ', 'i̇')) AS channel, lower(replace(trim(campaign, ' '), 'İ', 'i̇')) AS campaign, spend_usd, impressions,
           CASE WHEN impressions > 0 THEN (CAST(CAST(CASE WHEN (spend_usd / CAST(impressions AS DOUBLE) * 1000) < 0 THEN -floor(abs(spend_usd / CAST(impressions AS DOUBLE) * 1000) * 100 + 0.5 + 1e-6) ELSE floor(abs(spend_usd / CAST(impressions AS DOUBLE) * 1000) * 100 + 0.5 + 1e-6) END AS BIGINT) AS DOUBLE) / CAST(100 AS DOUBLE)) END AS cpm
    FROM ad_spend
    WHERE spend_usd > 0
)
SELECT * FROM stg_spend
