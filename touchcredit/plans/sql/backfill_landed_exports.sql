-- Linear revenue per key without and with the touches of landed export files.
WITH b AS ({build_attributed_revenue}),
a AS (WITH raw_events AS (SELECT * FROM main.raw_events UNION ALL BY NAME SELECT * EXCLUDE (file_name, line_no) FROM ({load_event_csv}))
      SELECT * FROM ({build_attributed_revenue}))
SELECT coalesce(a.event_date, b.event_date) AS event_date, coalesce(a.channel, b.channel) AS channel, coalesce(a.campaign, b.campaign) AS campaign,
       coalesce(b.converted_users, 0) AS converted_users_before, coalesce(a.converted_users, 0) AS converted_users_after,
       coalesce(b.revenue_linear, 0) AS revenue_linear_before, coalesce(a.revenue_linear, 0) AS revenue_linear_after
FROM a FULL JOIN b ON a.event_date IS NOT DISTINCT FROM b.event_date AND a.channel IS NOT DISTINCT FROM b.channel
 AND a.campaign IS NOT DISTINCT FROM b.campaign
