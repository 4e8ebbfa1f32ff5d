SELECT order_id, customer_id, status, order_created_at, max(order_updated_at) AS order_updated_at,
       customer_tier, sum(subtotal)::DOUBLE AS order_total, sum(quantity)::BIGINT AS total_items,
       count(*) AS line_item_count
FROM @order_detail_exact@ d
GROUP BY order_id, customer_id, status, order_created_at, customer_tier
