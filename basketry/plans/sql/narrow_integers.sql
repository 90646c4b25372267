SELECT column_name, min_value, max_value,
       CASE WHEN min_value >= -128 AND max_value <= 127 THEN 'tinyint'
            WHEN min_value >= -32768 AND max_value <= 32767 THEN 'smallint'
            WHEN min_value >= -2147483648 AND max_value <= 2147483647 THEN 'int'
            ELSE 'bigint' END AS narrow_type
FROM (
    SELECT 'user_id' AS column_name, min(user_id)::BIGINT AS min_value, max(user_id)::BIGINT AS max_value FROM clean
    UNION ALL SELECT 'order_id', min(order_id), max(order_id) FROM clean
    UNION ALL SELECT 'product_id', min(product_id), max(product_id) FROM clean
    UNION ALL SELECT 'order_number', min(order_number), max(order_number) FROM clean
    UNION ALL SELECT 'add_to_cart_order', min(add_to_cart_order), max(add_to_cart_order) FROM clean
    UNION ALL SELECT 'reordered', min(reordered), max(reordered) FROM clean
    UNION ALL SELECT 'order_dow', min(order_dow), max(order_dow) FROM clean
    UNION ALL SELECT 'order_hour_of_day', min(order_hour_of_day), max(order_hour_of_day) FROM clean
)
