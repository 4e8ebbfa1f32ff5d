SELECT category, customer_tier, dayofweek(timezone('UTC', order_created_at))::INTEGER AS day_of_week,
       sum(subtotal)::DOUBLE AS revenue, count(*) AS line_item_count
FROM @order_detail_exact@ d GROUP BY 1, 2, 3
