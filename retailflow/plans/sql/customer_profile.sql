-- Orders and their lines are totalled before customers join them.
WITH amounts AS (
  SELECT order_id, sum(quantity * unit_price) AS amount FROM order_items GROUP BY order_id
), history AS (
  SELECT customer_id, count(*) AS orders, sum(amount) AS amount, max(created_at) AS latest
  FROM shop_orders LEFT JOIN amounts ON amounts.order_id = shop_orders.id
  GROUP BY customer_id
), tastes AS (
  SELECT customer_id, count(*) AS categories
  FROM (SELECT DISTINCT shop_orders.customer_id, products.category
        FROM order_items
        JOIN products ON products.id = order_items.product_id
        JOIN shop_orders ON shop_orders.id = order_items.order_id
        WHERE products.category IS NOT NULL)
  GROUP BY customer_id
), totals AS (
  SELECT customers.*, coalesce(orders, 0) AS orders, coalesce(amount, 0) AS amount,
         coalesce(categories, 0) AS categories, latest
  FROM customers
  LEFT JOIN history ON history.customer_id = customers.id
  LEFT JOIN tastes ON tastes.customer_id = customers.id
)
SELECT id AS customer_id, email, name, tier, created_at,
       orders::BIGINT AS lifetime_order_count,
       amount::DOUBLE AS lifetime_spend,
       CASE WHEN amount < 200 THEN 'bronze' WHEN amount < 1000 THEN 'silver'
            WHEN amount < 5000 THEN 'gold' ELSE 'platinum' END AS computed_tier,
       amount::DOUBLE / nullif(orders, 0) AS avg_order_value,
       categories::BIGINT AS distinct_categories_purchased,
       latest AS last_order_date,
       rank() OVER (ORDER BY amount DESC)::INTEGER AS spend_rank
FROM totals
