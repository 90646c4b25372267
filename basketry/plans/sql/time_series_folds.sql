SELECT f.fold::INTEGER AS fold, r.user_id,
       CASE WHEN r.pos >= r.n - (4 - f.fold) * (r.n // 4) AND r.pos < r.n - (3 - f.fold) * (r.n // 4) THEN 'test'
            ELSE 'train' END AS role
FROM (
    SELECT x.user_id, row_number() OVER (ORDER BY x.order_id) - 1 AS pos, count(*) OVER () AS n
    FROM next_order o JOIN context x ON x.user_id = o.user_id
) r
CROSS JOIN range(1, 4) f(fold)
WHERE r.pos < r.n - (3 - f.fold) * (r.n // 4)
