-- Shared definitions for the reference SQL of the history jobs (DuckDB dialect).
-- The six inputs are views named aisles, departments, products, user_orders,
-- order_products_prior and order_products_train.
WITH
header_rows AS (
    SELECT order_id, user_id, eval_set, order_number, order_dow, order_hour_of_day,
           CASE WHEN isnan(days_since_prior_order) THEN NULL ELSE days_since_prior_order END
               AS days_since_prior_order,
           ingested_at
    FROM user_orders
),
headers AS (
    SELECT * FROM header_rows
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) = 1
),
catalog AS (
    SELECT p.product_id, p.product_name, p.aisle_id, p.department_id, a.aisle, d.department
    FROM products p
    LEFT JOIN aisles a ON a.aisle_id = p.aisle_id
    LEFT JOIN departments d ON d.department_id = p.department_id
),
prior_lines AS (
    SELECT DISTINCT order_id, product_id, add_to_cart_order, reordered FROM order_products_prior
),
train_lines AS (
    SELECT DISTINCT order_id, product_id, add_to_cart_order, reordered FROM order_products_train
),
prior_joined AS (
    SELECT l.order_id, l.product_id, l.add_to_cart_order, l.reordered,
           c.aisle_id, c.department_id, c.aisle, c.department,
           h.user_id, h.eval_set, h.order_number, h.order_dow, h.order_hour_of_day,
           h.days_since_prior_order, h.order_id IS NOT NULL AS has_header
    FROM prior_lines l
    LEFT JOIN headers h ON h.order_id = l.order_id
    LEFT JOIN catalog c ON c.product_id = l.product_id
),
judged AS (
    SELECT * EXCLUDE (days_since_prior_order),
           coalesce(days_since_prior_order, 0.0) AS days_since_prior_order,
           CASE
               WHEN NOT has_header THEN 'no_header'
               WHEN order_hour_of_day NOT BETWEEN 0 AND 23 THEN 'bad_hour'
               WHEN coalesce(days_since_prior_order, 0.0) < 0 THEN 'bad_gap'
               WHEN order_number <= 0 THEN 'bad_order_number'
               WHEN add_to_cart_order <= 0 THEN 'bad_cart_position'
           END AS reason
    FROM prior_joined
),
clean AS (
    SELECT order_id, product_id, add_to_cart_order, reordered, aisle_id, department_id, aisle,
           department, user_id, eval_set, order_number, order_dow, order_hour_of_day,
           days_since_prior_order
    FROM judged WHERE reason IS NULL
),
bounds AS (
    SELECT quantile_cont(add_to_cart_order, 0.01) AS c_lo, quantile_cont(add_to_cart_order, 0.99) AS c_hi,
           quantile_cont(days_since_prior_order, 0.01) AS g_lo, quantile_cont(days_since_prior_order, 0.99) AS g_hi,
           quantile_cont(order_number, 0.01) AS o_lo, quantile_cont(order_number, 0.99) AS o_hi
    FROM clean
),
clipped AS (
    SELECT c.order_id, c.product_id, c.reordered, c.user_id,
           c.add_to_cart_order AS raw_add_to_cart_order,
           CASE WHEN c.add_to_cart_order < b.c_lo THEN b.c_lo WHEN c.add_to_cart_order > b.c_hi THEN b.c_hi
                ELSE c.add_to_cart_order END::DOUBLE AS add_to_cart_order,
           CASE WHEN c.days_since_prior_order < b.g_lo THEN b.g_lo WHEN c.days_since_prior_order > b.g_hi THEN b.g_hi
                ELSE c.days_since_prior_order END::DOUBLE AS days_since_prior_order,
           CASE WHEN c.order_number < b.o_lo THEN b.o_lo WHEN c.order_number > b.o_hi THEN b.o_hi
                ELSE c.order_number END::DOUBLE AS order_number
    FROM clean c CROSS JOIN bounds b
),
order_level AS (
    SELECT user_id, order_id, count(product_id) AS basket,
           max(days_since_prior_order) AS gap, max(order_number) AS onum
    FROM clipped GROUP BY user_id, order_id
),
last_orders AS (
    SELECT user_id, gap FROM order_level
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY onum DESC, order_id ASC) = 1
),
user_features AS (
    SELECT o.user_id, o.user_total_orders, o.user_avg_basket_size, l.user_reorder_ratio,
           l.user_mean_days_between_orders, lo.gap AS user_last_order_recency
    FROM (SELECT user_id, count(*)::BIGINT AS user_total_orders, avg(basket) AS user_avg_basket_size
          FROM order_level GROUP BY user_id) o
    JOIN (SELECT user_id, avg(reordered) AS user_reorder_ratio,
                 avg(days_since_prior_order) AS user_mean_days_between_orders
          FROM clipped GROUP BY user_id) l ON l.user_id = o.user_id
    JOIN last_orders lo ON lo.user_id = o.user_id
),
product_features AS (
    SELECT product_id, count(*)::BIGINT AS prod_orders, avg(reordered) AS prod_reorder_rate,
           avg(add_to_cart_order) AS prod_avg_add_to_cart_order,
           avg(order_number) AS prod_avg_order_number_when_bought
    FROM clipped GROUP BY product_id
),
pair_features AS (
    SELECT user_id, product_id, user_prod_prior_purchase_count, user_prod_avg_reorder_prob,
           max(pair_last) OVER (PARTITION BY user_id) - pair_last AS user_prod_days_since_last_purchase_orders
    FROM (SELECT user_id, product_id, count(*)::BIGINT AS user_prod_prior_purchase_count,
                 avg(reordered) AS user_prod_avg_reorder_prob, max(order_number) AS pair_last
          FROM clipped GROUP BY user_id, product_id)
),
next_headers AS (
    SELECT h.* FROM headers h WHERE h.order_id IN (SELECT order_id FROM train_lines)
),
context AS (
    SELECT user_id, order_id, order_dow, order_hour_of_day,
           coalesce(days_since_prior_order, 0.0) AS target_days_to_next_order
    FROM next_headers
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY order_id) = 1
),
labels AS (
    SELECT DISTINCT c.user_id, t.product_id
    FROM train_lines t JOIN context c ON c.order_id = t.order_id
    WHERE t.reordered = 1
),
reorder AS (
    SELECT p.user_id, p.product_id, p.user_prod_prior_purchase_count, p.user_prod_avg_reorder_prob,
           p.user_prod_days_since_last_purchase_orders,
           u.user_total_orders, u.user_avg_basket_size, u.user_reorder_ratio,
           u.user_mean_days_between_orders, u.user_last_order_recency,
           f.prod_orders, f.prod_reorder_rate, f.prod_avg_add_to_cart_order,
           f.prod_avg_order_number_when_bought,
           c.aisle_id, c.department_id, c.aisle, c.department,
           x.order_dow, x.order_hour_of_day,
           (CASE WHEN l.user_id IS NULL THEN 0 ELSE 1 END)::TINYINT AS y_reordered_next
    FROM pair_features p
    LEFT JOIN user_features u ON u.user_id = p.user_id
    LEFT JOIN context x ON x.user_id = p.user_id
    LEFT JOIN product_features f ON f.product_id = p.product_id
    LEFT JOIN catalog c ON c.product_id = p.product_id
    LEFT JOIN labels l ON l.user_id = p.user_id AND l.product_id = p.product_id
),
next_order AS (
    SELECT u.*, x.order_dow, x.order_hour_of_day, x.target_days_to_next_order
    FROM user_features u JOIN context x ON x.user_id = u.user_id
),
tagged_lines AS (
    SELECT 'prior' AS source, order_id, product_id, add_to_cart_order, reordered FROM order_products_prior
    UNION ALL
    SELECT 'train' AS source, order_id, product_id, add_to_cart_order, reordered FROM order_products_train
),
lines_headers AS (
    SELECT l.order_id, l.product_id, l.add_to_cart_order, l.reordered, h.user_id, h.eval_set,
           h.order_number, h.order_dow, h.order_hour_of_day, h.days_since_prior_order
    FROM prior_lines l LEFT JOIN headers h ON h.order_id = l.order_id
),
counts AS (
    SELECT count(*) FILTER (WHERE y_reordered_next = 1) AS p,
           count(*) FILTER (WHERE y_reordered_next = 0) AS n
    FROM reorder
)
