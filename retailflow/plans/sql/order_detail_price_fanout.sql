WITH cur AS (SELECT id, price FROM @current_products@ c)
SELECT i.id AS line_item_id, i.product_id, i.unit_price, p.price AS old_price, cur.price AS current_price
FROM order_items i JOIN products p ON p.id = i.product_id JOIN cur ON cur.id = p.id
WHERE p.price IS DISTINCT FROM cur.price
