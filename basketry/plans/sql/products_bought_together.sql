, baskets AS (
    SELECT DISTINCT order_id, product_id FROM clean
),
sizes AS (
    SELECT product_id, count(*)::BIGINT AS orders FROM baskets GROUP BY product_id
),
pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*)::BIGINT AS orders_both
    FROM baskets a JOIN baskets b ON b.order_id = a.order_id AND a.product_id < b.product_id
    GROUP BY a.product_id, b.product_id
)
SELECT p.product_a, p.product_b, p.orders_both, a.orders AS orders_a, b.orders AS orders_b,
       p.orders_both::DOUBLE * (SELECT count(DISTINCT order_id) FROM baskets) / (a.orders::DOUBLE * b.orders) AS lift
FROM pairs p JOIN sizes a ON a.product_id = p.product_a JOIN sizes b ON b.product_id = p.product_b
