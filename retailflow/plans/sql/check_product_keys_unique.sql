SELECT 'unique_order_detail' AS check_name, count(*) = 0 AS passed, count(*)::DOUBLE AS measured
FROM (SELECT line_item_id FROM @order_detail_exact@ a GROUP BY 1 HAVING count(*) > 1)
UNION ALL
SELECT 'unique_order_summary', count(*) = 0, count(*)::DOUBLE
FROM (SELECT order_id FROM @order_summary@ b GROUP BY 1 HAVING count(*) > 1)
UNION ALL
SELECT 'unique_inventory_position', count(*) = 0, count(*)::DOUBLE
FROM (SELECT product_id, warehouse_id FROM @inventory_position@ c GROUP BY 1, 2 HAVING count(*) > 1)
UNION ALL
SELECT 'unique_sales_by_dim', count(*) = 0, count(*)::DOUBLE
FROM (SELECT category, customer_tier, day_of_week FROM @sales_by_dim@ d GROUP BY 1, 2, 3 HAVING count(*) > 1)
UNION ALL
SELECT 'unique_revenue_histogram', count(*) = 0, count(*)::DOUBLE
FROM (SELECT bucket FROM @revenue_histogram@ e GROUP BY 1 HAVING count(*) > 1)
