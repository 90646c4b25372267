SELECT column_name, missing_percent FROM (
    UNPIVOT (
        SELECT 100.0 * count(*) FILTER (WHERE order_id IS NULL) / count(*) AS order_id,
               100.0 * count(*) FILTER (WHERE product_id IS NULL) / count(*) AS product_id,
               100.0 * count(*) FILTER (WHERE add_to_cart_order IS NULL) / count(*) AS add_to_cart_order,
               100.0 * count(*) FILTER (WHERE reordered IS NULL) / count(*) AS reordered,
               100.0 * count(*) FILTER (WHERE aisle_id IS NULL) / count(*) AS aisle_id,
               100.0 * count(*) FILTER (WHERE department_id IS NULL) / count(*) AS department_id,
               100.0 * count(*) FILTER (WHERE aisle IS NULL) / count(*) AS aisle,
               100.0 * count(*) FILTER (WHERE department IS NULL) / count(*) AS department,
               100.0 * count(*) FILTER (WHERE user_id IS NULL) / count(*) AS user_id,
               100.0 * count(*) FILTER (WHERE eval_set IS NULL) / count(*) AS eval_set,
               100.0 * count(*) FILTER (WHERE order_number IS NULL) / count(*) AS order_number,
               100.0 * count(*) FILTER (WHERE order_dow IS NULL) / count(*) AS order_dow,
               100.0 * count(*) FILTER (WHERE order_hour_of_day IS NULL) / count(*) AS order_hour_of_day,
               100.0 * count(*) FILTER (WHERE days_since_prior_order IS NULL) / count(*) AS days_since_prior_order
        FROM prior_joined
    ) ON COLUMNS(*) INTO NAME column_name VALUE missing_percent
) WHERE missing_percent > 0
