SELECT 'history' AS source, reordered::INTEGER AS value,
       count(*) / sum(count(*)) OVER () AS share
FROM order_products_prior WHERE reordered IS NOT NULL GROUP BY reordered
UNION ALL
SELECT 'reorder_dataset', y_reordered_next::INTEGER, count(*) / sum(count(*)) OVER ()
FROM reorder GROUP BY y_reordered_next
