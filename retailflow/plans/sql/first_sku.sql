SELECT sku FROM products ORDER BY id LIMIT 1
