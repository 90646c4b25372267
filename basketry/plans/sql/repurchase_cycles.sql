, days AS (
    SELECT order_id, sum(greatest(coalesce(days_since_prior_order, 0.0), 0.0)) OVER (
               PARTITION BY user_id ORDER BY order_number, order_id ROWS UNBOUNDED PRECEDING) AS day
    FROM headers
),
purchases AS (
    SELECT DISTINCT c.user_id, c.product_id, c.order_id, d.day, c.order_number
    FROM clean c JOIN days d ON d.order_id = c.order_id
),
last_days AS (
    SELECT user_id, day AS last_day FROM purchases
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY order_number DESC, order_id DESC) = 1
),
pairs AS (
    SELECT user_id, product_id, count(*)::BIGINT AS purchases, min(day) AS first_bought, max(day) AS last_bought
    FROM purchases GROUP BY user_id, product_id
),
cycles AS (
    SELECT p.user_id, product_id, purchases,
           CASE WHEN purchases > 1 THEN (last_bought - first_bought) / (purchases - 1) END AS mean_days_between,
           last_day - last_bought AS days_since_last
    FROM pairs p JOIN last_days l ON l.user_id = p.user_id
)
SELECT *, mean_days_between - days_since_last AS days_until_due FROM cycles
