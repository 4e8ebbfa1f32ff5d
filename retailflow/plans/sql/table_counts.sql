SELECT 'orders' AS table_name, count(*) AS row_count FROM shop_orders
UNION ALL SELECT 'items', count(*) FROM order_items
UNION ALL SELECT 'customers', count(*) FROM customers
