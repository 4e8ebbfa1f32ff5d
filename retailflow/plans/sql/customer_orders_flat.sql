WITH flat AS (SELECT * FROM @order_detail_exact@ x),
ranked AS (SELECT customer_id, rank() OVER (ORDER BY sum(subtotal) DESC) AS spend_rank FROM flat GROUP BY customer_id)
SELECT d.line_item_id, d.order_id, d.customer_id, d.status, d.order_created_at, d.order_updated_at,
       d.product_id, d.quantity, d.unit_price, d.subtotal, d.sku, d.product_name, d.category,
       d.current_price, d.customer_email, d.customer_tier, d.line_margin, r.spend_rank::INTEGER AS spend_rank
FROM @order_detail@ d JOIN ranked r ON r.customer_id = d.customer_id
WHERE d.customer_id = @busiest_customer@
ORDER BY d.order_created_at DESC
