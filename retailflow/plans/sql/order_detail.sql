SELECT i.id AS line_item_id, i.order_id, o.customer_id, o.status,
       o.created_at AS order_created_at, o.updated_at AS order_updated_at,
       i.product_id, i.quantity, i.unit_price::DOUBLE AS unit_price,
       (i.quantity * i.unit_price)::DOUBLE AS subtotal,
       p.sku, p.name AS product_name, p.category, p.price::DOUBLE AS current_price,
       c.email AS customer_email, c.tier AS customer_tier, p.cost::DOUBLE AS unit_cost,
       ((i.unit_price - p.cost) * i.quantity)::DOUBLE AS line_margin,
       CASE WHEN i.unit_price > 0 THEN (i.unit_price - p.cost)::DOUBLE / i.unit_price::DOUBLE
            ELSE 0.0 END AS margin_pct
FROM order_items i
JOIN shop_orders o ON o.id = i.order_id
JOIN products p ON p.id = i.product_id
JOIN customers c ON c.id = o.customer_id
