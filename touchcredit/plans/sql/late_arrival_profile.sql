-- Arrival lag per event day.
WITH l AS (SELECT CAST(event_timestamp AS DATE) AS event_date, epoch_us(loaded_at) - epoch_us(event_timestamp) AS lag
           FROM raw_events WHERE event_timestamp IS NOT NULL)
SELECT event_date, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE lag <= 3600000000) AS BIGINT) AS within_hour,
       CAST(count(*) FILTER (WHERE lag > 3600000000 AND lag <= 86400000000) AS BIGINT) AS within_day,
       CAST(count(*) FILTER (WHERE lag > 86400000000) AS BIGINT) AS after_day,
       CAST(max(lag) AS DOUBLE) / CAST(3600000000 AS DOUBLE) AS max_lag_hours
FROM l GROUP BY event_date
