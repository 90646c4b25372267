SELECT 'orders_per_user' AS measure, count(*)::BIGINT AS n, avg(v) AS mean, stddev_samp(v) AS std,
       min(v)::DOUBLE AS min, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50,
       quantile_cont(v, 0.75) AS q75, max(v)::DOUBLE AS max
FROM (SELECT user_id, count(DISTINCT order_id) AS v FROM lines_headers WHERE user_id IS NOT NULL GROUP BY user_id)
UNION ALL
SELECT 'lines_per_product', count(*), avg(v), stddev_samp(v), min(v), quantile_cont(v, 0.25),
       quantile_cont(v, 0.5), quantile_cont(v, 0.75), max(v)
FROM (SELECT product_id, count(*) AS v FROM lines_headers GROUP BY product_id)
