SELECT i.id AS line_item_id, i.order_id, o.customer_id, o.status, o.created_at AS order_created_at,
       i.product_id, i.quantity, i.unit_price, i.quantity * i.unit_price AS subtotal, p.category,
       c.tier AS customer_tier
FROM @current_order_items@ i JOIN @current_orders@ o ON o.id = i.order_id
JOIN @current_products@ p ON p.id = i.product_id JOIN @current_customers@ c ON c.id = o.customer_id
