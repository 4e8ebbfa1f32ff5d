WITH t AS (
  SELECT 'cdc.shop.orders' AS check_name, count(*) AS n,
         count(*) FILTER (WHERE created_at = TIMESTAMPTZ '1970-01-01 00:00:00+00') AS e FROM @direct_orders@ a
  UNION ALL
  SELECT 'cdc.shop.customers', count(*), count(*) FILTER (WHERE created_at = TIMESTAMPTZ '1970-01-01 00:00:00+00') FROM @direct_customers@ b
  UNION ALL
  SELECT 'cdc.shop.products', count(*), count(*) FILTER (WHERE created_at = TIMESTAMPTZ '1970-01-01 00:00:00+00') FROM @direct_products@ c)
SELECT check_name, coalesce(CASE WHEN n > 0 THEN e / n::DOUBLE END IN (0.0, 1.0), false) AS passed,
       CASE WHEN n > 0 THEN e / n::DOUBLE END AS measured
FROM t
