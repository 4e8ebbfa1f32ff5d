WITH ch AS (
  SELECT seq, commit_ts, op,
         coalesce(try_cast(json_extract_string("after", '$.order_id') AS BIGINT),
                  try_cast(json_extract_string("before", '$.order_id') AS BIGINT)) AS order_id,
         try_cast(json_extract_string("after", '$.quantity') AS INTEGER)
           * try_cast(json_extract_string("after", '$.unit_price') AS DECIMAL(10,2)) AS a,
         try_cast(json_extract_string("before", '$.quantity') AS INTEGER)
           * try_cast(json_extract_string("before", '$.unit_price') AS DECIMAL(10,2)) AS b
  FROM @valid_log@ v WHERE table_name = 'order_items'),
eff AS (
  SELECT seq, commit_ts, order_id,
         CASE op WHEN 'c' THEN coalesce(a, 0) WHEN 'd' THEN -coalesce(b, 0)
                 ELSE coalesce(a, 0) - coalesce(b, 0) END AS effect
  FROM ch)
SELECT w.customer_id, timezone('UTC', e.commit_ts)::DATE AS commit_day, sum(e.effect) AS delta,
       count(*) AS changes
FROM eff e JOIN @order_owner@ w ON w.order_id = e.order_id
GROUP BY 1, 2
