SELECT inv.warehouse_id, inv.quantity, p.name AS product_name, p.category, p.price::DOUBLE AS price,
       p.cost::DOUBLE AS cost, coalesce(u.units, 0)::DOUBLE AS total_units_sold,
       CASE WHEN coalesce(u.units, 0) > 0 THEN inv.quantity / u.units::DOUBLE END AS stock_to_sales_ratio
FROM inventory inv JOIN products p ON p.id = inv.product_id
LEFT JOIN (SELECT product_id, sum(quantity) AS units FROM order_items GROUP BY product_id) u
  ON u.product_id = inv.product_id
WHERE p.sku = @first_sku@
