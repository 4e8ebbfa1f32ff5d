SELECT p.category, c.tier AS customer_tier, isodow(timezone('UTC', o.created_at))::INTEGER AS day_of_week,
       sum(i.quantity * i.unit_price)::DOUBLE AS revenue, count(*) AS line_item_count
FROM @direct_order_items@ i JOIN @direct_orders@ o ON o.id = i.order_id
JOIN @direct_products@ p ON p.id = i.product_id JOIN @direct_customers@ c ON c.id = o.customer_id
GROUP BY 1, 2, 3
