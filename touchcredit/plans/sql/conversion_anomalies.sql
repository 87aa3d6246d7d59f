-- Conversion rows with problems, one row per problem.
WITH c AS (SELECT *, coalesce(converted, false) AS conv FROM conversions),
rep AS (SELECT user_id, count(*) AS n FROM c WHERE conv AND user_id IS NOT NULL GROUP BY user_id)
SELECT c.user_id, c.converted, c.conversion_timestamp, c.order_value, 'missing_timestamp' AS reason FROM c WHERE conv AND conversion_timestamp IS NULL
UNION ALL SELECT c.user_id, c.converted, c.conversion_timestamp, c.order_value, 'missing_value' FROM c WHERE conv AND order_value IS NULL
UNION ALL SELECT c.user_id, c.converted, c.conversion_timestamp, c.order_value, 'non_positive_value' FROM c WHERE conv AND order_value <= 0
UNION ALL SELECT c.user_id, c.converted, c.conversion_timestamp, c.order_value, 'value_without_conversion' FROM c WHERE NOT conv AND order_value IS NOT NULL
UNION ALL SELECT c.user_id, c.converted, c.conversion_timestamp, c.order_value, 'missing_user_id' FROM c WHERE user_id IS NULL
UNION ALL SELECT c.user_id, c.converted, c.conversion_timestamp, c.order_value, 'padded_or_upper_user_id' FROM c WHERE user_id <> lower(replace(trim(user_id, ' '), 'İ', 'i̇'))
UNION ALL SELECT c.user_id, c.converted, c.conversion_timestamp, c.order_value, 'repeated_user_id' FROM c JOIN rep r ON c.user_id = r.user_id WHERE c.conv AND r.n > 1
