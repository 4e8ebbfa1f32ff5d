SELECT id AS product_id, sku, name, category, price::DOUBLE AS price, cost::DOUBLE AS cost,
       (price - cost)::DOUBLE AS margin, created_at
FROM products
