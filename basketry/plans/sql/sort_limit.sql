SELECT row_number() OVER (ORDER BY prod_orders DESC, product_id ASC)::INTEGER AS position,
       product_id, prod_orders, prod_reorder_rate
FROM product_features
ORDER BY prod_orders DESC, product_id ASC
LIMIT 20
