-- The raw touch log.
SELECT * FROM raw_events
