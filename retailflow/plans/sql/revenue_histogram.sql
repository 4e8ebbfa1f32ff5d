WITH totals AS (
  SELECT order_id, sum(subtotal) AS total
  FROM @order_detail_exact@ d
  WHERE order_created_at >= TIMESTAMPTZ '2025-01-01 00:00:00+00' - INTERVAL 90 DAY
  GROUP BY order_id, customer_id, status, order_created_at, customer_tier)
SELECT (floor(total / 50) * 50)::DOUBLE AS bucket, count(*) AS order_count,
       sum(total)::DOUBLE AS total_revenue
FROM totals GROUP BY 1
