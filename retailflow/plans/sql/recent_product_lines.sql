WITH top AS (SELECT product_id FROM order_items GROUP BY product_id ORDER BY count(*) DESC, product_id LIMIT 1)
SELECT line_item_id, order_id, product_name, current_price, quantity, order_created_at
FROM @order_detail@ d WHERE product_id = (SELECT product_id FROM top)
ORDER BY order_created_at DESC, order_id DESC, line_item_id DESC LIMIT 5
