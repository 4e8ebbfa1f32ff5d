WITH pos AS (SELECT * FROM @inventory_position@ x WHERE quantity < 10)
SELECT pos.category, pos.product_id, pos.sku, pos.product_name, pos.warehouse_id, pos.quantity,
       pos.price, round(pos.quantity * p.price, 2)::DOUBLE AS inventory_value, pos.updated_at,
       CASE WHEN pos.quantity = 0 THEN 'OUT_OF_STOCK' WHEN pos.quantity <= 5 THEN 'CRITICAL'
            ELSE 'LOW' END AS stock_status
FROM pos JOIN products p ON p.id = pos.product_id
ORDER BY pos.category, pos.quantity, pos.product_id, pos.warehouse_id
