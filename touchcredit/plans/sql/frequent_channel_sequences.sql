-- Sequences of two or three channels in the paths of at least one buyer in a hundred.
WITH f AS (SELECT *, bool_or(is_converted_user) OVER (PARTITION BY user_id) AS buyer FROM ({touches_flagged})),
p AS (SELECT user_id, buyer, channel, row_number() OVER (PARTITION BY user_id ORDER BY event_timestamp, session_id, channel) AS i
      FROM f WHERE is_converted_user = buyer),
n AS (SELECT count(DISTINCT user_id) FILTER (buyer) AS b, count(DISTINCT user_id) FILTER (NOT buyer) AS o FROM p),
one AS (SELECT user_id, buyer, channel AS c1, min(i) AS i FROM p WHERE channel IS NOT NULL GROUP BY ALL),
two AS (SELECT one.user_id, one.buyer, c1, channel AS c2, min(p.i) AS i FROM one JOIN p ON p.user_id = one.user_id AND p.i > one.i
        WHERE channel IS NOT NULL GROUP BY ALL),
three AS (SELECT two.user_id, two.buyer, c1, c2, channel AS c3 FROM two JOIN p ON p.user_id = two.user_id AND p.i > two.i
          WHERE channel IS NOT NULL GROUP BY ALL),
s AS (SELECT buyer, c1, c2, NULL AS c3 FROM two UNION ALL SELECT buyer, c1, c2, c3 FROM three),
g AS (SELECT c1, c2, c3, count(*) FILTER (buyer) AS buyers, count(*) FILTER (NOT buyer) AS other_users FROM s GROUP BY ALL)
SELECT c1 AS first_channel, c2 AS second_channel, c3 AS third_channel, buyers, other_users,
       CASE WHEN other_users > 0 THEN (buyers / b) / (other_users / o) END AS lift
FROM g, n WHERE buyers > 0 AND buyers * 100 >= b
