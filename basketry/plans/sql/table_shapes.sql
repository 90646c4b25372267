SELECT 'aisles' AS table_name, (SELECT count(*) FROM aisles)::BIGINT AS rows, 2 AS columns,
       'aisle_id,aisle' AS column_names
UNION ALL SELECT 'departments', (SELECT count(*) FROM departments), 2, 'department_id,department'
UNION ALL SELECT 'products', (SELECT count(*) FROM products), 4, 'product_id,product_name,aisle_id,department_id'
UNION ALL SELECT 'user_orders', (SELECT count(*) FROM user_orders), 8,
    'order_id,user_id,eval_set,order_number,order_dow,order_hour_of_day,days_since_prior_order,ingested_at'
UNION ALL SELECT 'order_products_prior', (SELECT count(*) FROM order_products_prior), 5,
    'order_id,product_id,add_to_cart_order,reordered,ingested_at'
UNION ALL SELECT 'order_products_train', (SELECT count(*) FROM order_products_train), 5,
    'order_id,product_id,add_to_cart_order,reordered,ingested_at'
UNION ALL SELECT 'products_full', (SELECT count(*) FROM catalog), 6,
    'product_id,product_name,aisle_id,department_id,aisle,department'
UNION ALL SELECT 'prior_full', (SELECT count(*) FROM order_products_prior), 14,
    'order_id,product_id,add_to_cart_order,reordered,aisle_id,department_id,aisle,department,user_id,eval_set,order_number,order_dow,order_hour_of_day,days_since_prior_order'
UNION ALL SELECT 'train_full', (SELECT count(*) FROM order_products_train), 14,
    'order_id,product_id,add_to_cart_order,reordered,aisle_id,department_id,aisle,department,user_id,eval_set,order_number,order_dow,order_hour_of_day,days_since_prior_order'
