-- Repeated user ids among staged conversions.
WITH stg_conversions AS (
    SELECT user_id, conversion_timestamp, CAST(conversion_timestamp AS DATE) AS conversion_date, order_value
    FROM conversions
    WHERE coalesce(converted, false) AND conversion_timestamp IS NOT NULL AND order_value IS NOT NULL
)
SELECT user_id, CAST(count(*) AS BIGINT) AS n_rows FROM stg_conversions WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) > 1
