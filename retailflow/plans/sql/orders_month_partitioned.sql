SELECT id, customer_id, status, created_at, updated_at,
       (year(timezone('UTC', created_at)) * 100 + month(timezone('UTC', created_at)))::INTEGER AS ym
FROM shop_orders
