WITH t AS (
  SELECT order_id, sum(subtotal) AS total FROM @order_detail_exact@ x
  WHERE order_created_at > TIMESTAMPTZ '2025-01-01 00:00:00+00' - INTERVAL 90 DAY
  GROUP BY order_id)
SELECT (floor(total / 50) * 50)::DOUBLE AS bucket, count(*) AS order_count,
       sum(total)::DOUBLE AS total_revenue
FROM t GROUP BY 1
