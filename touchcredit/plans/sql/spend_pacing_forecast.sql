-- Month-to-date and projected spend per series and day.
WITH d AS (SELECT channel, campaign, spend_date, sum(CAST(spend_usd AS DECIMAL(38, 6))) AS s
           FROM ({stage_ad_spend}) WHERE spend_date IS NOT NULL GROUP BY ALL),
m AS (SELECT a.channel, a.campaign, a.spend_date, CAST(sum(b.s) AS DOUBLE) AS total
      FROM d a JOIN d b ON a.channel IS NOT DISTINCT FROM b.channel AND a.campaign IS NOT DISTINCT FROM b.campaign
       AND b.spend_date BETWEEN date_trunc('month', a.spend_date) AND a.spend_date GROUP BY ALL)
SELECT channel, campaign, spend_date, total AS month_to_date_spend,
       total / day(spend_date) * day(last_day(spend_date)) AS projected_month_spend
FROM m
