WITH d AS (SELECT count(*) FILTER (WHERE day_of_week NOT BETWEEN 0 AND 6) AS n FROM @sales_by_dim@ x),
b AS (SELECT count(*) FILTER (WHERE bucket < 0 OR abs(bucket - round(bucket / 50) * 50) > 0.01) AS n1,
             count(*) FILTER (WHERE order_count <= 0) AS n2 FROM @revenue_histogram@ y)
SELECT 'dow_in_range' AS check_name, n = 0 AS passed, n::DOUBLE AS measured FROM d
UNION ALL SELECT 'bucket_multiple_of_50', n1 = 0, n1::DOUBLE FROM b
UNION ALL SELECT 'bucket_count_positive', n2 = 0, n2::DOUBLE FROM b
