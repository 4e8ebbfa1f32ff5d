SELECT line_item_id, order_id, customer_id, status, order_created_at, order_updated_at, product_id,
       quantity, unit_price, subtotal, sku, product_name, category, current_price, customer_email,
       customer_tier, line_margin, computed_tier, avg_order_value, distinct_categories_purchased,
       last_order_date, spend_rank
FROM @customer_profile_lines@ x WHERE customer_id = @busiest_customer@
ORDER BY order_created_at DESC
