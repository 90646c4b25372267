SELECT a, b,
       CASE WHEN stddev_samp(x) = 0 OR stddev_samp(y) = 0 THEN NULL
            ELSE covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) END AS r
FROM (
    SELECT p.a, p.b,
           CASE p.a WHEN 'add_to_cart_order' THEN add_to_cart_order
                    WHEN 'days_since_prior_order' THEN days_since_prior_order ELSE order_number END AS x,
           CASE p.b WHEN 'add_to_cart_order' THEN add_to_cart_order
                    WHEN 'days_since_prior_order' THEN days_since_prior_order ELSE order_number END AS y
    FROM clipped
    CROSS JOIN (
        SELECT a.c AS a, b.c AS b
        FROM (VALUES ('add_to_cart_order'), ('days_since_prior_order'), ('order_number')) a(c)
        CROSS JOIN (VALUES ('add_to_cart_order'), ('days_since_prior_order'), ('order_number')) b(c)
    ) p
)
WHERE x IS NOT NULL AND y IS NOT NULL
GROUP BY a, b
