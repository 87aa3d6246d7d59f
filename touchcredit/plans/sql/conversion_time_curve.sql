-- Share of users who have bought by each day after their first touch.
WITH e AS ({stage_events}), o AS ({stage_conversions}),
f AS (SELECT DISTINCT ON (user_id) user_id, channel AS first_channel, event_timestamp AS t
      FROM e ORDER BY user_id, event_timestamp, session_id, channel NULLS LAST, campaign NULLS LAST),
b AS (SELECT user_id, min(conversion_timestamp) AS b FROM o GROUP BY ALL),
z AS (SELECT greatest((SELECT max(event_timestamp) FROM e), (SELECT max(conversion_timestamp) FROM o)) AS z),
u AS (SELECT first_channel, b IS NOT NULL AS bought, (epoch_us(coalesce(b, z)) - epoch_us(t)) // 86400000000 AS day
      FROM f LEFT JOIN b USING (user_id), z WHERE b IS NULL OR b >= t),
d AS (SELECT first_channel, day, count(*) AS bought FROM u WHERE bought GROUP BY ALL),
r AS (SELECT d.first_channel, d.day, any_value(d.bought) AS bought, count(*) AS at_risk
      FROM d JOIN u ON u.first_channel IS NOT DISTINCT FROM d.first_channel AND u.day >= d.day GROUP BY ALL)
SELECT first_channel, day, at_risk, bought,
       1 - product(1 - bought / at_risk) OVER (PARTITION BY first_channel ORDER BY day) AS share_bought
FROM r
