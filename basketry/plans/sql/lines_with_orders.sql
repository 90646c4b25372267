SELECT l.source, l.order_id, l.product_id, l.add_to_cart_order, l.reordered,
       h.user_id, h.eval_set, h.order_number, h.order_dow, h.order_hour_of_day, h.days_since_prior_order
FROM tagged_lines l LEFT JOIN headers h ON h.order_id = l.order_id
