-- Rows per relation before and after the users with a refunded order are gone.
WITH gone AS (SELECT user_id FROM conversions WHERE order_value < 0 AND user_id IS NOT NULL),
before_ AS (SELECT 'raw_events' AS relation_name, count(*) AS n FROM raw_events
    UNION ALL SELECT 'conversions', count(*) FROM conversions
    UNION ALL SELECT 'int_user_touchpoints', count(*) FROM ({build_journeys})
    UNION ALL SELECT 'mart_attributed_revenue', count(*) FROM ({build_attributed_revenue})
    UNION ALL SELECT 'mart_roas_by_channel', count(*) FROM ({build_roas_report})),
after_ AS (
    WITH raw_events AS (SELECT * FROM main.raw_events WHERE user_id IS NULL OR user_id NOT IN (SELECT user_id FROM gone)),
    conversions AS (SELECT * FROM main.conversions WHERE user_id IS NULL OR user_id NOT IN (SELECT user_id FROM gone))
    SELECT 'raw_events' AS relation_name, count(*) AS n FROM raw_events
    UNION ALL SELECT 'conversions', count(*) FROM conversions
    UNION ALL SELECT 'int_user_touchpoints', count(*) FROM ({build_journeys})
    UNION ALL SELECT 'mart_attributed_revenue', count(*) FROM ({build_attributed_revenue})
    UNION ALL SELECT 'mart_roas_by_channel', count(*) FROM ({build_roas_report}))
SELECT relation_name, before_.n AS rows_before, after_.n AS rows_after FROM before_ JOIN after_ USING (relation_name)
