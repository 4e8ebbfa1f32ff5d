SELECT i.id AS line_item_id, i.order_id, o.customer_id, o.status,
       o.created_at AS order_created_at, o.updated_at AS order_updated_at,
       i.product_id, i.quantity, i.unit_price, i.quantity * i.unit_price AS subtotal,
       p.sku, p.name AS product_name, p.category, p.price, p.cost,
       c.email AS customer_email, c.tier AS customer_tier
FROM order_items i
JOIN shop_orders o ON o.id = i.order_id
JOIN products p ON p.id = i.product_id
JOIN customers c ON c.id = o.customer_id
