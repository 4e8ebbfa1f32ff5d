WITH d AS (SELECT customer_id, timezone('UTC', order_created_at) AS ts FROM @order_detail_exact@ x),
f AS (SELECT customer_id, date_trunc('month', min(ts)) AS cohort_month FROM d GROUP BY customer_id),
k AS (
  SELECT f.cohort_month, d.customer_id, date_diff('day', f.cohort_month::DATE, d.ts::DATE) AS days
  FROM d JOIN f USING (customer_id) WHERE d.ts >= f.cohort_month + INTERVAL 1 DAY),
c AS (
  SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size,
         count(DISTINCT CASE WHEN days BETWEEN 1 AND 30 THEN customer_id END) AS retained_30d,
         count(DISTINCT CASE WHEN days BETWEEN 1 AND 60 THEN customer_id END) AS retained_60d,
         count(DISTINCT CASE WHEN days BETWEEN 1 AND 90 THEN customer_id END) AS retained_90d
  FROM k GROUP BY cohort_month)
SELECT timezone('UTC', cohort_month) AS cohort_month, cohort_size, retained_30d, retained_60d, retained_90d,
       ((2 * retained_30d * 1000 + cohort_size) // (2 * cohort_size)) / 10.0 AS retention_rate_30d_pct,
       ((2 * retained_60d * 1000 + cohort_size) // (2 * cohort_size)) / 10.0 AS retention_rate_60d_pct,
       ((2 * retained_90d * 1000 + cohort_size) // (2 * cohort_size)) / 10.0 AS retention_rate_90d_pct
FROM c
