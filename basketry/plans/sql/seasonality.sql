SELECT 'hour' AS dimension, order_hour_of_day AS value, count(*)::BIGINT AS n_lines
FROM lines_headers WHERE order_hour_of_day IS NOT NULL GROUP BY order_hour_of_day
UNION ALL
SELECT 'weekday', order_dow, count(*) FROM lines_headers WHERE order_dow IS NOT NULL GROUP BY order_dow
