SELECT user_id, product_id, user_prod_prior_purchase_count, user_total_orders, prod_orders, aisle, department,
       order_dow, order_hour_of_day
FROM reorder
