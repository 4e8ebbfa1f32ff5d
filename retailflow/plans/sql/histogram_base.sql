WITH t AS (
  SELECT o.id, sum(i.quantity * i.unit_price) AS total
  FROM shop_orders o JOIN order_items i ON i.order_id = o.id
  WHERE o.created_at >= TIMESTAMPTZ '2025-01-01 00:00:00+00' - INTERVAL 90 DAY
  GROUP BY o.id)
SELECT (floor(total / 50) * 50)::DOUBLE AS bucket, count(*) AS order_count,
       sum(total)::DOUBLE AS total_revenue
FROM t GROUP BY 1
