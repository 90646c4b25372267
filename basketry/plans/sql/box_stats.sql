SELECT stage, column_name, q1, median, q3,
       min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
       max(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
       count(*) FILTER (WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1))::BIGINT AS n_outliers
FROM (
    SELECT v.*, quantile_cont(x, 0.25) OVER w AS q1, quantile_cont(x, 0.5) OVER w AS median,
           quantile_cont(x, 0.75) OVER w AS q3
    FROM (
        SELECT 'before' AS stage, 'add_to_cart_order' AS column_name, add_to_cart_order::DOUBLE AS x FROM clean
        UNION ALL SELECT 'before', 'days_since_prior_order', days_since_prior_order FROM clean
        UNION ALL SELECT 'before', 'order_number', order_number FROM clean
        UNION ALL SELECT 'after', 'add_to_cart_order', add_to_cart_order FROM clipped
        UNION ALL SELECT 'after', 'days_since_prior_order', days_since_prior_order FROM clipped
        UNION ALL SELECT 'after', 'order_number', order_number FROM clipped
    ) v
    WINDOW w AS (PARTITION BY stage, column_name)
)
GROUP BY stage, column_name, q1, median, q3
