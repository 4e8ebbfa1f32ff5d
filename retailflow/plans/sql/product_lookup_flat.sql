WITH flat AS (SELECT * FROM @order_detail_exact@ x),
s AS (
  SELECT sku, category, sum(quantity) AS units, sum(subtotal) AS revenue,
         count(DISTINCT customer_id) AS buyers FROM flat GROUP BY sku, category),
r AS (
  SELECT sku, category, count(*) AS repeaters FROM (
    SELECT sku, category, customer_id FROM flat WHERE customer_id IS NOT NULL GROUP BY sku, category, customer_id
    HAVING count(DISTINCT order_id) >= 2) GROUP BY sku, category),
ranked AS (
  SELECT s.sku, s.category, s.units::DOUBLE AS total_units_sold, s.revenue::DOUBLE AS total_revenue,
         s.buyers::BIGINT AS buyer_count, coalesce(r.repeaters, 0)::BIGINT AS repeat_buyer_count,
         CASE WHEN s.buyers > 0 THEN coalesce(r.repeaters, 0) / s.buyers::DOUBLE ELSE 0.0 END AS repeat_buyer_rate,
         (rank() OVER (PARTITION BY s.category ORDER BY s.units DESC))::INTEGER AS category_sales_rank
  FROM s LEFT JOIN r USING (sku, category))
SELECT * FROM ranked WHERE sku = @first_sku@
