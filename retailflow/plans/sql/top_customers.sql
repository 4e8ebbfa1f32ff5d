WITH g AS (
  SELECT customer_id, max(customer_email) AS customer_email, max(customer_tier) AS customer_tier,
         count(DISTINCT order_id) AS total_orders, sum(quantity)::BIGINT AS total_units,
         sum(subtotal) AS spend, count(*) AS lines,
         min(order_created_at) AS first_order_at, max(order_created_at) AS last_order_at
  FROM @order_detail_exact@ x GROUP BY customer_id)
SELECT customer_id, customer_email, customer_tier, total_orders, total_units,
       round(spend, 2)::DOUBLE AS lifetime_spend,
       sign(spend) * ((2 * abs(spend * 100)::HUGEINT + lines) // (2 * lines)) / 100.0 AS avg_line_item_value,
       sign(spend) * ((2 * abs(spend * 100)::HUGEINT + total_orders) // (2 * total_orders)) / 100.0 AS avg_order_value,
       first_order_at, last_order_at
FROM g ORDER BY lifetime_spend DESC, customer_id ASC LIMIT 10
