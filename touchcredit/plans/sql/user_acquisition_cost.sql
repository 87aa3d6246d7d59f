-- Ad cost of every user with a touch, beside their orders.
WITH e AS ({stage_events}),
k AS (SELECT event_date, channel, campaign, count(*) AS n FROM e GROUP BY ALL),
s AS (SELECT spend_date, channel, campaign, sum(spend_usd) AS s FROM ({stage_ad_spend}) GROUP BY ALL),
c AS (SELECT e.user_id, count(*) AS touches, coalesce(sum(s / n), 0) AS ad_cost
      FROM e LEFT JOIN k USING (event_date, channel, campaign)
      LEFT JOIN s ON s.spend_date = e.event_date AND s.channel = e.channel AND s.campaign = e.campaign GROUP BY ALL),
o AS (SELECT user_id, count(*) AS orders, sum(order_value) AS order_value FROM ({stage_conversions}) GROUP BY ALL)
SELECT user_id, touches, ad_cost, coalesce(orders, 0) AS orders, coalesce(order_value, 0) AS order_value FROM c LEFT JOIN o USING (user_id)
