WITH checks AS (
  SELECT 'unique_customer_id' AS check_name, coalesce(sum(c) FILTER (WHERE c > 1), 0) AS v FROM (SELECT count(*) AS c FROM customers GROUP BY id)
  UNION ALL SELECT 'unique_product_id', coalesce(sum(c) FILTER (WHERE c > 1), 0) FROM (SELECT count(*) AS c FROM products GROUP BY id)
  UNION ALL SELECT 'unique_product_sku', coalesce(sum(c) FILTER (WHERE c > 1), 0) FROM (SELECT count(*) AS c FROM products GROUP BY sku)
  UNION ALL SELECT 'unique_order_id', coalesce(sum(c) FILTER (WHERE c > 1), 0) FROM (SELECT count(*) AS c FROM shop_orders GROUP BY id)
  UNION ALL SELECT 'unique_item_id', coalesce(sum(c) FILTER (WHERE c > 1), 0) FROM (SELECT count(*) AS c FROM order_items GROUP BY id)
  UNION ALL SELECT 'unique_inventory_key', coalesce(sum(c) FILTER (WHERE c > 1), 0) FROM (SELECT count(*) AS c FROM inventory GROUP BY product_id, warehouse_id)
  UNION ALL SELECT 'fk_order_customer', count(*) FROM shop_orders o WHERE o.customer_id IS NULL OR o.customer_id NOT IN (SELECT id FROM customers WHERE id IS NOT NULL)
  UNION ALL SELECT 'fk_item_order', count(*) FROM order_items i WHERE i.order_id IS NULL OR i.order_id NOT IN (SELECT id FROM shop_orders WHERE id IS NOT NULL)
  UNION ALL SELECT 'fk_item_product', count(*) FROM order_items i WHERE i.product_id IS NULL OR i.product_id NOT IN (SELECT id FROM products WHERE id IS NOT NULL)
  UNION ALL SELECT 'fk_inventory_product', count(*) FROM inventory i WHERE i.product_id IS NULL OR i.product_id NOT IN (SELECT id FROM products WHERE id IS NOT NULL)
  UNION ALL SELECT 'item_quantity_positive', count(*) FROM order_items WHERE quantity IS NULL OR quantity <= 0
  UNION ALL SELECT 'inventory_quantity_nonnegative', count(*) FROM inventory WHERE quantity IS NULL OR quantity < 0)
SELECT check_name, v = 0 AS passed, v::BIGINT AS violations FROM checks
