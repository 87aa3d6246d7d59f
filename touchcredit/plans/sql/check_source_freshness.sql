-- Staleness of the touch log at its newest load time.
SELECT 'raw_events' AS source_name, newest_event, as_of,
       CAST((epoch_us(as_of) - epoch_us(newest_event)) // 1000000 AS BIGINT) AS age_seconds,
       CASE WHEN newest_event IS NULL THEN 'error'
            WHEN (epoch_us(as_of) - epoch_us(newest_event)) // 1000000 > 172800 THEN 'error'
            WHEN (epoch_us(as_of) - epoch_us(newest_event)) // 1000000 > 86400 THEN 'warn'
            ELSE 'pass' END AS status
FROM (SELECT max(event_timestamp) AS newest_event, max(loaded_at) AS as_of FROM raw_events) t
