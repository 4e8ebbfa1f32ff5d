WITH d AS (SELECT customer_id, order_created_at AS created_at FROM @order_detail_exact@ x),
f AS (SELECT customer_id, min(created_at) AS first FROM d GROUP BY customer_id),
r AS (
  SELECT d.customer_id, date_trunc('month', timezone('UTC', f.first)) AS cohort_month,
         (epoch_us(d.created_at) - epoch_us(f.first)) // 2592000000000 AS m
  FROM d JOIN f USING (customer_id))
SELECT timezone('UTC', cohort_month) AS cohort_month, m::INTEGER AS months_after_first,
       count(DISTINCT customer_id) AS customers
FROM r WHERE m BETWEEN 0 AND 3 GROUP BY 1, 2
