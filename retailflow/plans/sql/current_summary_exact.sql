SELECT o.id AS order_id, o.customer_id, o.status, o.created_at AS order_created_at,
       max(o.updated_at) AS order_updated_at, c.tier AS customer_tier,
       sum(i.quantity * i.unit_price) AS order_total, sum(i.quantity)::BIGINT AS total_items,
       count(*) AS line_item_count
FROM @current_order_items@ i
JOIN @current_orders@ o ON o.id = i.order_id
JOIN @current_products@ p ON p.id = i.product_id
JOIN @current_customers@ c ON c.id = o.customer_id
GROUP BY o.id, o.customer_id, o.status, o.created_at, c.tier
