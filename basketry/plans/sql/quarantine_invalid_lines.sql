SELECT order_id, product_id, add_to_cart_order, reason FROM judged WHERE reason IS NOT NULL
