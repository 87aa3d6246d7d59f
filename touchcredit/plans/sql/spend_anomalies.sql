-- Spend lines with problems, one row per problem.
WITH a AS (SELECT * FROM ad_spend),
g AS (SELECT spend_date, channel, campaign, spend_usd, impressions, count(*) AS n FROM ad_spend GROUP BY ALL)
SELECT a.spend_date, a.channel, a.campaign, a.spend_usd, a.impressions, 'missing_spend' AS reason FROM a WHERE spend_usd IS NULL
UNION ALL SELECT a.spend_date, a.channel, a.campaign, a.spend_usd, a.impressions, 'non_positive_spend' FROM a WHERE spend_usd <= 0
UNION ALL SELECT a.spend_date, a.channel, a.campaign, a.spend_usd, a.impressions, 'missing_date' FROM a WHERE spend_date IS NULL
UNION ALL SELECT a.spend_date, a.channel, a.campaign, a.spend_usd, a.impressions, 'missing_campaign' FROM a WHERE campaign IS NULL
UNION ALL SELECT a.spend_date, a.channel, a.campaign, a.spend_usd, a.impressions, 'missing_impressions' FROM a WHERE impressions IS NULL
UNION ALL SELECT a.spend_date, a.channel, a.campaign, a.spend_usd, a.impressions, 'zero_impressions' FROM a WHERE impressions = 0 AND spend_usd > 0
UNION ALL SELECT a.spend_date, a.channel, a.campaign, a.spend_usd, a.impressions, 'repeated_line' FROM a JOIN g
  ON a.spend_date IS NOT DISTINCT FROM g.spend_date AND a.channel IS NOT DISTINCT FROM g.channel
 AND a.campaign IS NOT DISTINCT FROM g.campaign AND a.spend_usd IS NOT DISTINCT FROM g.spend_usd
 AND a.impressions IS NOT DISTINCT FROM g.impressions
WHERE g.n > 1
