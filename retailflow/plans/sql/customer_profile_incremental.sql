WITH base AS (
  SELECT c.id AS customer_id, count(DISTINCT o.id) AS lifetime_order_count,
         coalesce(sum(i.quantity * i.unit_price), 0) AS spend,
         count(DISTINCT p.category) AS distinct_categories_purchased, max(o.created_at) AS last_order_date
  FROM @current_customers@ c
  LEFT JOIN @current_orders@ o ON o.customer_id = c.id
  LEFT JOIN @current_order_items@ i ON i.order_id = o.id
  LEFT JOIN @current_products@ p ON p.id = i.product_id
  GROUP BY c.id)
SELECT customer_id, lifetime_order_count::BIGINT AS lifetime_order_count, spend::DOUBLE AS lifetime_spend,
       CASE WHEN spend >= 5000 THEN 'platinum' WHEN spend >= 1000 THEN 'gold'
            WHEN spend >= 200 THEN 'silver' ELSE 'bronze' END AS computed_tier,
       CASE WHEN lifetime_order_count > 0 THEN spend::DOUBLE / lifetime_order_count END AS avg_order_value,
       distinct_categories_purchased::BIGINT AS distinct_categories_purchased, last_order_date,
       (rank() OVER (ORDER BY spend DESC))::INTEGER AS spend_rank
FROM base
