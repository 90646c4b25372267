SELECT user_id,
       (CASE WHEN pos < (n // 3) + (CASE WHEN n % 3 > 0 THEN 1 ELSE 0 END) THEN 0
             WHEN pos < 2 * (n // 3) + (CASE WHEN n % 3 > 0 THEN 1 ELSE 0 END)
                        + (CASE WHEN n % 3 > 1 THEN 1 ELSE 0 END) THEN 1
             ELSE 2 END)::INTEGER AS fold
FROM (SELECT user_id, row_number() OVER (ORDER BY user_id) - 1 AS pos, count(*) OVER () AS n FROM next_order)
