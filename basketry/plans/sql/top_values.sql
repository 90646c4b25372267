SELECT dimension, rank::INTEGER AS rank, value, n_lines FROM (
    SELECT dimension, value, n_lines,
           row_number() OVER (PARTITION BY dimension ORDER BY n_lines DESC, num ASC, value ASC) AS rank
    FROM (
        SELECT 'product_id' AS dimension, product_id::VARCHAR AS value, product_id::DOUBLE AS num,
               count(*)::BIGINT AS n_lines
        FROM clean WHERE product_id IS NOT NULL GROUP BY product_id
        UNION ALL
        SELECT 'aisle', aisle, NULL, count(*) FROM clean WHERE aisle IS NOT NULL GROUP BY aisle
        UNION ALL
        SELECT 'department', department, NULL, count(*) FROM clean WHERE department IS NOT NULL GROUP BY department
    )
) WHERE rank <= 10
