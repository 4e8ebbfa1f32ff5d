SELECT DISTINCT product_id FROM @order_detail_exact@ x ORDER BY product_id LIMIT 50
