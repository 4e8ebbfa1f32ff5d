WITH me AS (SELECT @busiest_customer@ AS id),
ranked AS (
  SELECT o.customer_id, rank() OVER (ORDER BY sum(i.quantity * i.unit_price) DESC) AS spend_rank
  FROM shop_orders o JOIN order_items i ON i.order_id = o.id GROUP BY o.customer_id),
m AS (
  SELECT o.customer_id, count(DISTINCT o.id) AS orders, sum(i.quantity * i.unit_price) AS spend,
         count(DISTINCT p.category) AS cats, max(o.created_at) AS last_order_date
  FROM shop_orders o JOIN order_items i ON i.order_id = o.id JOIN products p ON p.id = i.product_id
  WHERE o.customer_id = (SELECT id FROM me) GROUP BY o.customer_id)
SELECT d.line_item_id, d.order_id, d.customer_id, d.status, d.order_created_at, d.order_updated_at,
       d.product_id, d.quantity, d.unit_price, d.subtotal, d.sku, d.product_name, d.category,
       d.current_price, d.customer_email, d.customer_tier, d.line_margin,
       CASE WHEN m.spend >= 5000 THEN 'platinum' WHEN m.spend >= 1000 THEN 'gold'
            WHEN m.spend >= 200 THEN 'silver' ELSE 'bronze' END AS computed_tier,
       m.spend::DOUBLE / m.orders AS avg_order_value, m.cats::BIGINT AS distinct_categories_purchased,
       m.last_order_date, r.spend_rank::INTEGER AS spend_rank
FROM @order_detail@ d JOIN m ON m.customer_id = d.customer_id JOIN ranked r ON r.customer_id = d.customer_id
ORDER BY d.order_created_at DESC
