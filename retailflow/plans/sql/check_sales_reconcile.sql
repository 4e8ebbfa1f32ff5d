WITH a AS (SELECT sum(revenue) AS a FROM @sales_by_dim@ x),
b AS (SELECT sum(subtotal) AS b FROM @order_detail@ y),
m AS (SELECT a, b, CASE WHEN b <> 0 THEN abs(a - b) / b END AS measured FROM a, b)
SELECT 'sales_by_dim_vs_order_detail' AS check_name,
       coalesce(b > 0 AND a > 0 AND measured < 0.01, false) AS passed, measured
FROM m
