WITH units AS (SELECT product_id, sum(quantity) AS units FROM @current_order_items@ i GROUP BY product_id)
SELECT inv.product_id, inv.warehouse_id, inv.quantity, inv.updated_at,
       coalesce(u.units, 0)::DOUBLE AS total_units_sold,
       CASE WHEN coalesce(u.units, 0) > 0 THEN inv.quantity / u.units::DOUBLE END AS stock_to_sales_ratio
FROM @current_inventory@ inv JOIN @current_products@ p ON p.id = inv.product_id
LEFT JOIN units u ON u.product_id = inv.product_id
