SELECT y_reordered_next, n_rows,
       sum(n_rows) OVER () / (count(*) OVER () * n_rows) AS weight
FROM (
    SELECT 1::TINYINT AS y_reordered_next, p AS n_rows FROM counts WHERE p > 0
    UNION ALL
    SELECT 0::TINYINT, least(5 * p, n) FROM counts WHERE least(5 * p, n) > 0
) q
