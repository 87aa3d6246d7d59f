-- Valid touches with calendar fields.
SELECT *, CAST(event_timestamp AS DATE) AS event_date, CAST(hour(event_timestamp) AS INTEGER) AS event_hour,
       CAST(dayofweek(event_timestamp) + 1 AS INTEGER) AS event_dow
FROM raw_events WHERE session_id IS NOT NULL AND user_id IS NOT NULL AND event_timestamp IS NOT NULL
