WITH t AS (
  SELECT order_id, sum(subtotal) AS total FROM @order_detail_exact@ x
  WHERE order_created_at >= TIMESTAMPTZ '2025-01-01 00:00:00+00' - INTERVAL 90 DAY
  GROUP BY order_id)
SELECT (floor(total / 50) * 50)::DOUBLE AS bucket_start,
       (floor(total / 50) * 50)::DOUBLE + 49.99 AS bucket_end,
       count(*) AS order_count, round(sum(total), 2)::DOUBLE AS bucket_revenue
FROM t GROUP BY 1 ORDER BY 1
