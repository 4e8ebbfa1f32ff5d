WITH snap AS (
  SELECT o.customer_id, sum(i.quantity * i.unit_price) AS amount
  FROM order_items i JOIN shop_orders o ON o.id = i.order_id GROUP BY o.customer_id),
parts AS (SELECT customer_id, delta AS amount FROM @customer_spend_partials_exact@ x)
SELECT customer_id, sum(amount)::DOUBLE AS lifetime_spend
FROM (SELECT * FROM snap UNION ALL SELECT * FROM parts) GROUP BY customer_id
