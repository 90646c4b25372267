, lengths AS (SELECT user_total_orders AS n_orders, count(*) AS users FROM user_features GROUP BY 1),
deciles AS (
  SELECT n_orders, CAST(1 + (10 * (sum(users) OVER (ORDER BY n_orders) - users)) // (sum(users) OVER ()) AS INT) AS decile
  FROM lengths
),
ranked AS (SELECT decile, r.* FROM reorder r JOIN deciles d ON d.n_orders = r.user_total_orders),
numbers AS (
  SELECT decile, y_reordered_next AS y, CAST(COLUMNS(* EXCLUDE (decile, y_reordered_next, aisle, department)) AS DOUBLE)
  FROM ranked
),
texts AS (SELECT decile, aisle, department FROM ranked)
SELECT decile, feature, count(*) AS rows, avg(CAST(v IS NULL AS INT)) AS null_share, avg(v) AS mean,
       avg(v) FILTER (WHERE y = 1) AS mean_reordered, avg(v) FILTER (WHERE y = 0) AS mean_not_reordered
FROM numbers UNPIVOT INCLUDE NULLS (v FOR feature IN (COLUMNS(* EXCLUDE (decile, y)))) GROUP BY decile, feature
UNION ALL
SELECT decile, feature, count(*), avg(CAST(v IS NULL AS INT)), NULL, NULL, NULL
FROM texts UNPIVOT INCLUDE NULLS (v FOR feature IN (aisle, department)) GROUP BY decile, feature
