SELECT
  (SELECT customer_id FROM shop_orders GROUP BY customer_id ORDER BY count(*) DESC, customer_id LIMIT 1) AS busiest_customer_id,
  (SELECT min(id) FROM shop_orders) AS first_order_id,
  (SELECT sku FROM products ORDER BY id LIMIT 1) AS first_sku,
  (SELECT warehouse_id FROM inventory GROUP BY warehouse_id ORDER BY count(*) DESC, warehouse_id LIMIT 1) AS top_warehouse_id
