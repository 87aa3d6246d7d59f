-- Channel values learned from earlier users against the orders of each later month's new users.
WITH e AS (SELECT user_id, coalesce(channel, '(none)') AS channel, event_date FROM ({stage_events})),
h AS (SELECT user_id, CAST(date_trunc('month', min(event_date)) AS DATE) AS cohort_month FROM e GROUP BY ALL),
c AS (SELECT * FROM ({touch_credit})),
l AS (SELECT user_id, coalesce(channel, '(none)') AS channel, unnest(['first_touch', 'last_touch', 'linear', 'time_decay', 'u_shaped']) AS model,
             unnest([credit_first_touch, credit_last_touch, credit_linear, credit_time_decay, credit_u_shaped]) AS x FROM c),
m AS (SELECT DISTINCT model FROM l), k AS (SELECT DISTINCT cohort_month FROM h),
t AS (SELECT k.cohort_month, channel, count(*) AS n FROM k JOIN h ON h.cohort_month < k.cohort_month JOIN e USING (user_id) GROUP BY ALL),
g AS (SELECT k.cohort_month, model, channel, fsum(x) AS x FROM k JOIN h ON h.cohort_month < k.cohort_month JOIN l USING (user_id) GROUP BY ALL),
v AS (SELECT cohort_month, channel, model, coalesce(x, 0) / n AS v FROM t CROSS JOIN m LEFT JOIN g USING (cohort_month, channel, model)),
p AS (SELECT h.cohort_month, h.user_id, m.model, coalesce(fsum(v), 0) AS p
      FROM h JOIN e USING (user_id) CROSS JOIN m LEFT JOIN v ON v.cohort_month = h.cohort_month AND v.channel = e.channel AND v.model = m.model GROUP BY ALL),
a AS (SELECT user_id, order_value AS a FROM c WHERE touchpoint_position = 1)
SELECT cohort_month, model, count(*) AS users, fsum(p) AS predicted_revenue, sum(coalesce(a, 0)) AS actual_revenue,
       CASE WHEN min(p) < max(p) AND min(coalesce(a, 0)) < max(coalesce(a, 0)) THEN corr(p, coalesce(a, 0)) END AS correlation
FROM p LEFT JOIN a USING (user_id) WHERE cohort_month > (SELECT min(cohort_month) FROM k)
GROUP BY cohort_month, model
