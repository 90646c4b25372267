SELECT 'user_id' AS column_name, count(DISTINCT user_id)::BIGINT AS n_distinct FROM clean
UNION ALL SELECT 'product_id', count(DISTINCT product_id) FROM clean
UNION ALL SELECT 'aisle_id', count(DISTINCT aisle_id) FROM clean
UNION ALL SELECT 'department_id', count(DISTINCT department_id) FROM clean
UNION ALL SELECT 'aisle', count(DISTINCT aisle) FROM clean
UNION ALL SELECT 'department', count(DISTINCT department) FROM clean
UNION ALL SELECT 'order_id', count(DISTINCT order_id) FROM clean
