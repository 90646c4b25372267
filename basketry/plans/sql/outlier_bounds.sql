SELECT 'add_to_cart_order' AS column_name, b.c_lo::DOUBLE AS lo, b.c_hi::DOUBLE AS hi,
       (SELECT count(*) FROM clean WHERE add_to_cart_order < b.c_lo)::BIGINT AS n_below,
       (SELECT count(*) FROM clean WHERE add_to_cart_order > b.c_hi)::BIGINT AS n_above
FROM bounds b
UNION ALL
SELECT 'days_since_prior_order', b.g_lo, b.g_hi,
       (SELECT count(*) FROM clean WHERE days_since_prior_order < b.g_lo),
       (SELECT count(*) FROM clean WHERE days_since_prior_order > b.g_hi)
FROM bounds b
UNION ALL
SELECT 'order_number', b.o_lo, b.o_hi,
       (SELECT count(*) FROM clean WHERE order_number < b.o_lo),
       (SELECT count(*) FROM clean WHERE order_number > b.o_hi)
FROM bounds b
