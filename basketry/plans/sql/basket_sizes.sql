SELECT user_id, order_id, count(product_id)::BIGINT AS basket_size FROM clean GROUP BY user_id, order_id
