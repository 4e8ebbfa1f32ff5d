WITH served AS (SELECT * FROM @order_detail@ a),
fresh AS (
  SELECT i.id AS line_item_id, (i.quantity * i.unit_price)::DOUBLE AS subtotal, p.name AS product_name,
         c.email AS customer_email, i.order_id, i.product_id, i.quantity
  FROM order_items i JOIN shop_orders o ON o.id = i.order_id JOIN products p ON p.id = i.product_id
  JOIN customers c ON c.id = o.customer_id),
d AS (
  SELECT count(*) AS n FROM served s FULL OUTER JOIN fresh f ON f.line_item_id = s.line_item_id
  WHERE s.line_item_id IS NULL OR f.line_item_id IS NULL OR abs(s.subtotal - f.subtotal) > 0.01
     OR s.product_name IS DISTINCT FROM f.product_name OR s.customer_email IS DISTINCT FROM f.customer_email
     OR s.order_id <> f.order_id OR s.product_id <> f.product_id OR s.quantity <> f.quantity),
inv AS (SELECT * FROM @inventory_position@ b),
units AS (SELECT product_id, sum(quantity) AS u FROM order_items GROUP BY 1),
finv AS (
  SELECT i.product_id, i.warehouse_id, coalesce(u.u, 0) AS total_units_sold,
         CASE WHEN u.u > 0 THEN i.quantity / u.u::DOUBLE END AS stock_to_sales_ratio
  FROM inventory i JOIN products p ON p.id = i.product_id LEFT JOIN units u ON u.product_id = i.product_id),
v AS (
  SELECT count(*) AS n FROM inv s FULL OUTER JOIN finv f ON f.product_id = s.product_id AND f.warehouse_id = s.warehouse_id
  WHERE s.product_id IS NULL OR f.product_id IS NULL OR abs(s.total_units_sold - f.total_units_sold) > 0.01
     OR (s.stock_to_sales_ratio IS NULL) <> (f.stock_to_sales_ratio IS NULL)
     OR abs(s.stock_to_sales_ratio - f.stock_to_sales_ratio) > 0.01),
prof AS (SELECT * FROM @customer_profile@ c),
sp AS (SELECT o.customer_id, sum(i.quantity * i.unit_price) AS s FROM order_items i JOIN shop_orders o ON o.id = i.order_id GROUP BY 1),
fsp AS (SELECT c.id AS customer_id, coalesce(sp.s, 0)::DOUBLE AS lifetime_spend FROM customers c LEFT JOIN sp ON sp.customer_id = c.id),
l AS (
  SELECT count(*) AS n FROM prof s FULL OUTER JOIN fsp f ON f.customer_id = s.customer_id
  WHERE s.customer_id IS NULL OR f.customer_id IS NULL OR abs(s.lifetime_spend - f.lifetime_spend) > 0.01)
SELECT 'order_detail' AS check_name, n = 0 AS passed, n::DOUBLE AS measured FROM d
UNION ALL SELECT 'inventory_position', n = 0, n::DOUBLE FROM v
UNION ALL SELECT 'lifetime_spend', n = 0, n::DOUBLE FROM l
