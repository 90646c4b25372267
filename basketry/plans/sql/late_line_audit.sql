SELECT CAST(l.ingested_at AS DATE) AS arrival_date, count(*)::BIGINT AS late_lines,
       max(floor(date_diff('microsecond', h.ingested_at, l.ingested_at) / 86400000000.0))::INTEGER AS max_delay_days
FROM (SELECT DISTINCT ON (order_id, product_id, add_to_cart_order) * FROM order_products_prior) l
JOIN headers h ON h.order_id = l.order_id
WHERE date_diff('microsecond', h.ingested_at, l.ingested_at) > 86400000000
GROUP BY CAST(l.ingested_at AS DATE)
