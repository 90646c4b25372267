SELECT order_id, product_id, raw_add_to_cart_order, add_to_cart_order, days_since_prior_order, order_number
FROM clipped
