WITH h AS (SELECT sum(total_revenue) AS h FROM @revenue_histogram@ x),
s AS (SELECT sum(order_total) AS s FROM @order_summary@ y)
SELECT 'histogram_within_total' AS check_name,
       coalesce(s > 0 AND h > 0 AND h <= s * 1.001, false) AS passed,
       CASE WHEN s <> 0 THEN h / s END AS measured
FROM h, s
