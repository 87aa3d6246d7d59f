-- Revenue per model and channel with its standard error over buyers.
WITH c AS ({touch_credit}),
n AS (SELECT count(DISTINCT user_id) AS n FROM c),
l AS (SELECT user_id, channel, unnest(['first_touch', 'last_touch', 'linear', 'time_decay', 'u_shaped']) AS model,
             unnest([credit_first_touch, credit_last_touch, credit_linear, credit_time_decay, credit_u_shaped]) AS x FROM c),
u AS (SELECT model, channel, user_id, sum(x) AS x FROM l GROUP BY ALL),
m AS (SELECT model, channel, count(*) AS buyers, sum(x) AS revenue FROM u GROUP BY ALL)
SELECT m.model, m.channel, CAST(any_value(buyers) AS BIGINT) AS buyers, any_value(revenue) AS revenue,
       sqrt(sum((x - revenue / n) ** 2) + any_value((n - buyers) * (revenue / n) ** 2)) AS standard_error
FROM m JOIN u ON u.model = m.model AND u.channel IS NOT DISTINCT FROM m.channel, n
GROUP BY m.model, m.channel
