WITH f AS (SELECT customer_id, min(created_at) AS first FROM shop_orders GROUP BY customer_id),
r AS (
  SELECT o.customer_id, date_trunc('month', timezone('UTC', f.first)) AS cohort_month,
         floor(date_diff('day', timezone('UTC', f.first)::DATE, timezone('UTC', o.created_at)::DATE) / 30) AS m
  FROM shop_orders o JOIN f USING (customer_id))
SELECT timezone('UTC', cohort_month) AS cohort_month, m::INTEGER AS months_after_first,
       count(DISTINCT customer_id) AS customers
FROM r GROUP BY 1, 2
