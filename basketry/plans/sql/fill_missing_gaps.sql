SELECT l.source, count(*)::BIGINT AS rows,
       100.0 * avg(CASE WHEN h.days_since_prior_order IS NULL THEN 1.0 ELSE 0.0 END) AS pct_null_before,
       0.0 AS pct_null_after
FROM tagged_lines l LEFT JOIN headers h ON h.order_id = l.order_id
GROUP BY l.source
