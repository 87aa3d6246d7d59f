-- Completed orders.
SELECT * FROM conversions WHERE coalesce(converted, false) AND conversion_timestamp IS NOT NULL AND order_value IS NOT NULL
