WITH d AS (SELECT * FROM @order_detail_exact@ x
           WHERE order_created_at >= TIMESTAMPTZ '2025-01-01 00:00:00+00' - INTERVAL 90 DAY),
g AS (
  SELECT category, customer_tier, isodow(timezone('UTC', order_created_at))::INTEGER AS day_of_week,
         dayname(timezone('UTC', order_created_at)) AS day_name,
         count(DISTINCT order_id) AS order_count, sum(quantity)::BIGINT AS units_sold,
         sum(subtotal) AS revenue, count(*) AS lines
  FROM d GROUP BY 1, 2, 3, 4)
SELECT category, customer_tier, day_of_week, day_name, order_count, units_sold,
       round(revenue, 2)::DOUBLE AS revenue,
       sign(revenue) * ((2 * abs(revenue * 100)::HUGEINT + lines) // (2 * lines)) / 100.0 AS avg_line_item_value
FROM g
