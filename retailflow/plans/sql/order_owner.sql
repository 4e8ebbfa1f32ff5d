SELECT order_id, customer_id FROM (
  SELECT order_id, customer_id, row_number() OVER (PARTITION BY order_id ORDER BY seq DESC) AS rn FROM (
    SELECT id AS order_id, customer_id, -9223372036854775808 AS seq FROM shop_orders
    UNION ALL
    SELECT try_cast(json_extract_string(row_key, '$.id') AS BIGINT), coalesce(try_cast(json_extract_string("after", '$.customer_id') AS BIGINT), try_cast(json_extract_string("before", '$.customer_id') AS BIGINT)), seq
    FROM @valid_log@ v WHERE table_name = 'shop_orders')
  WHERE customer_id IS NOT NULL) WHERE rn = 1
