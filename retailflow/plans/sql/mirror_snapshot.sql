WITH c AS (
  SELECT 'customers' AS table_name, count(*) AS rows_read,
         count(*) FILTER (WHERE id IS NULL OR email IS NULL OR name IS NULL OR tier IS NULL OR created_at IS NULL
                          OR id IN (SELECT id FROM customers GROUP BY id HAVING count(*) > 1)) AS bad
  FROM customers
  UNION ALL
  SELECT 'products', count(*),
         count(*) FILTER (WHERE id IS NULL OR sku IS NULL OR name IS NULL OR category IS NULL OR price IS NULL
                          OR cost IS NULL OR created_at IS NULL
                          OR id IN (SELECT id FROM products GROUP BY id HAVING count(*) > 1))
  FROM products
  UNION ALL
  SELECT 'shop_orders', count(*),
         count(*) FILTER (WHERE id IS NULL OR customer_id IS NULL OR status IS NULL OR created_at IS NULL
                          OR updated_at IS NULL
                          OR id IN (SELECT id FROM shop_orders GROUP BY id HAVING count(*) > 1))
  FROM shop_orders
  UNION ALL
  SELECT 'order_items', count(*),
         count(*) FILTER (WHERE id IS NULL OR order_id IS NULL OR product_id IS NULL OR quantity IS NULL
                          OR unit_price IS NULL OR quantity <= 0
                          OR id IN (SELECT id FROM order_items GROUP BY id HAVING count(*) > 1))
  FROM order_items
  UNION ALL
  SELECT 'inventory', count(*),
         count(*) FILTER (WHERE product_id IS NULL OR warehouse_id IS NULL OR quantity IS NULL
                          OR updated_at IS NULL OR quantity < 0
                          OR (product_id, warehouse_id) IN (SELECT (product_id, warehouse_id) FROM inventory
                                                           GROUP BY product_id, warehouse_id HAVING count(*) > 1))
  FROM inventory)
SELECT table_name, rows_read, rows_read - bad AS rows_written, bad AS rows_rejected FROM c
