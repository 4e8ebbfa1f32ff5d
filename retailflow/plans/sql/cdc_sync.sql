WITH names(table_name) AS (VALUES ('customers'), ('products'), ('shop_orders'), ('order_items'), ('inventory')),
live AS (
  SELECT 'customers' AS table_name, count(*) AS live_rows FROM @current_customers@ a
  UNION ALL SELECT 'products', count(*) FROM @current_products@ b
  UNION ALL SELECT 'shop_orders', count(*) FROM @current_orders@ c
  UNION ALL SELECT 'order_items', count(*) FROM @current_order_items@ d
  UNION ALL SELECT 'inventory', count(*) FROM @current_inventory@ e),
d AS (SELECT *, seq IN (SELECT seq FROM @valid_log@ v) AS ok FROM @distinct_log@ l),
per AS (
  SELECT table_name, count(*) FILTER (WHERE ok) AS applied, count(*) FILTER (WHERE NOT ok) AS quarantined
  FROM d GROUP BY table_name),
red AS (SELECT table_name, count(*) - count(DISTINCT seq) AS redelivered FROM change_log GROUP BY table_name)
SELECT n.table_name, l.live_rows, coalesce(p.applied, 0) AS applied, coalesce(p.quarantined, 0) AS quarantined,
       coalesce(r.redelivered, 0) AS redelivered
FROM names n JOIN live l USING (table_name) LEFT JOIN per p USING (table_name) LEFT JOIN red r USING (table_name)
