SELECT d.line_item_id, d.order_id, d.customer_id, d.status, d.order_created_at, d.product_id,
       d.quantity, d.unit_price, d.subtotal, d.sku, d.category, d.current_price, d.customer_tier,
       p.computed_tier, p.avg_order_value, p.distinct_categories_purchased, p.last_order_date,
       p.spend_rank
FROM @order_detail@ d JOIN @customer_profile@ p ON p.customer_id = d.customer_id
