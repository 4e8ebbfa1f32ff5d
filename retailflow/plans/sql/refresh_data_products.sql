SELECT 'order_detail' AS product, count(*) AS row_count FROM @order_detail_exact@ a
UNION ALL SELECT 'order_summary', count(*) FROM @order_summary@ b
UNION ALL SELECT 'customer_profile', count(*) FROM customers
UNION ALL SELECT 'product_catalog', count(*) FROM products
UNION ALL SELECT 'inventory_position', count(*) FROM @inventory_position@ c
UNION ALL SELECT 'product_performance', count(*) FROM products
UNION ALL SELECT 'customer_order_activity', count(*) FROM @customer_order_activity@ d
UNION ALL SELECT 'sales_by_dim', count(*) FROM @sales_by_dim@ e
UNION ALL SELECT 'revenue_histogram', count(*) FROM @revenue_histogram@ f
