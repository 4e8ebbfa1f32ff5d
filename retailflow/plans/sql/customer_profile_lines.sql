SELECT d.*, p.computed_tier, p.avg_order_value, p.distinct_categories_purchased, p.last_order_date, p.spend_rank
FROM @order_detail@ d JOIN @customer_profile@ p ON p.customer_id = d.customer_id
