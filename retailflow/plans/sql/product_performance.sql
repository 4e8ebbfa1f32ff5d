WITH lines AS (
  SELECT i.product_id, i.order_id, o.customer_id, i.quantity, i.quantity * i.unit_price AS amount
  FROM order_items i JOIN shop_orders o ON o.id = i.order_id),
sales AS (
  SELECT product_id, sum(quantity) AS units, sum(amount) AS revenue,
         count(DISTINCT customer_id) AS buyers
  FROM lines GROUP BY product_id),
repeaters AS (
  SELECT product_id, count(*) AS repeat_buyers FROM (
    SELECT product_id, customer_id FROM lines WHERE customer_id IS NOT NULL GROUP BY product_id, customer_id
    HAVING count(DISTINCT order_id) >= 2) GROUP BY product_id),
stats AS (
  SELECT p.id AS product_id, p.sku, p.name, p.category, p.price::DOUBLE AS price,
         p.cost::DOUBLE AS cost, coalesce(s.units, 0)::DOUBLE AS total_units_sold,
         coalesce(s.revenue, 0)::DOUBLE AS total_revenue,
         coalesce(s.buyers, 0)::BIGINT AS buyer_count,
         coalesce(r.repeat_buyers, 0)::BIGINT AS repeat_buyer_count,
         CASE WHEN coalesce(s.buyers, 0) > 0 THEN coalesce(r.repeat_buyers, 0) / s.buyers::DOUBLE
              ELSE 0.0 END AS repeat_buyer_rate
  FROM products p LEFT JOIN sales s ON s.product_id = p.id
  LEFT JOIN repeaters r ON r.product_id = p.id)
SELECT *, (rank() OVER (PARTITION BY category ORDER BY total_units_sold DESC))::INTEGER AS category_sales_rank
FROM stats
