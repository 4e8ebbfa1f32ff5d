WITH spend AS (
  SELECT o.customer_id, sum(i.quantity * i.unit_price) AS spend
  FROM order_items i JOIN shop_orders o ON o.id = i.order_id GROUP BY o.customer_id)
SELECT customer_id, spend::DOUBLE AS total_spend,
       (rank() OVER (ORDER BY spend DESC))::INTEGER AS spend_rank
FROM spend
