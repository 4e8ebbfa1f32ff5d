WITH g AS (
  SELECT category, count(DISTINCT order_id) AS order_count, sum(quantity)::BIGINT AS units_sold,
         sum(subtotal) AS revenue, sum(unit_price) AS prices, count(*) AS lines
  FROM @order_detail_exact@ x
  WHERE order_created_at >= TIMESTAMPTZ '2025-01-01 00:00:00+00' - INTERVAL 30 DAY
  GROUP BY category)
SELECT category, order_count, units_sold, round(revenue, 2)::DOUBLE AS revenue,
       sign(prices) * ((2 * abs(prices * 100)::HUGEINT + lines) // (2 * lines)) / 100.0 AS avg_unit_price,
       sign(revenue) * ((2 * abs(revenue * 100)::HUGEINT + order_count) // (2 * order_count)) / 100.0 AS avg_order_value
FROM g ORDER BY revenue DESC, category
