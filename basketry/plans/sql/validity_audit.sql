SELECT 'order_number' AS column_name, min(order_number)::BIGINT AS min_value, max(order_number)::BIGINT AS max_value,
       count(*) FILTER (WHERE order_number <= 0)::BIGINT AS n_invalid
FROM judged WHERE has_header AND order_hour_of_day BETWEEN 0 AND 23 AND days_since_prior_order >= 0
UNION ALL
SELECT 'add_to_cart_order', min(add_to_cart_order), max(add_to_cart_order),
       count(*) FILTER (WHERE add_to_cart_order <= 0)
FROM judged WHERE has_header AND order_hour_of_day BETWEEN 0 AND 23 AND days_since_prior_order >= 0
