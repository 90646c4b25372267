SELECT r.column_name, b.bin::INTEGER AS bin,
       r.lo + (b.bin - 1) * r.width AS lower,
       CASE WHEN b.bin = 15 THEN r.hi ELSE r.lo + b.bin * r.width END AS upper,
       count(v.x)::BIGINT AS n,
       count(v.x) / (r.nn * r.width) AS density
FROM (
    SELECT column_name, lo, hi, (hi - lo) / 15.0 AS width, nn FROM (
        SELECT column_name,
               CASE WHEN mn = mx THEN mn - 0.5 ELSE mn END AS lo,
               CASE WHEN mn = mx THEN mx + 0.5 ELSE mx END AS hi, nn
        FROM (
            SELECT 'add_to_cart_order' AS column_name, min(add_to_cart_order)::DOUBLE AS mn,
                   max(add_to_cart_order)::DOUBLE AS mx, count(add_to_cart_order) AS nn FROM clean
            UNION ALL SELECT 'days_since_prior_order', min(days_since_prior_order), max(days_since_prior_order),
                   count(days_since_prior_order) FROM clean
            UNION ALL SELECT 'order_number', min(order_number), max(order_number), count(order_number) FROM clean
        )
    )
) r
CROSS JOIN range(1, 16) b(bin)
LEFT JOIN (
    SELECT 'add_to_cart_order' AS column_name, add_to_cart_order::DOUBLE AS x FROM clean
    UNION ALL SELECT 'days_since_prior_order', days_since_prior_order FROM clean
    UNION ALL SELECT 'order_number', order_number FROM clean
) v ON v.column_name = r.column_name
   AND least(floor((v.x - r.lo) / r.width)::INTEGER + 1, 15) = b.bin
GROUP BY r.column_name, b.bin, r.lo, r.hi, r.width, r.nn
