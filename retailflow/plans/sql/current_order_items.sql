WITH ch AS (
  SELECT seq, op, try_cast(json_extract_string(row_key, '$.id') AS BIGINT) AS id, try_cast(json_extract_string("after", '$.order_id') AS BIGINT) AS order_id, try_cast(json_extract_string("after", '$.product_id') AS BIGINT) AS product_id, try_cast(json_extract_string("after", '$.quantity') AS INTEGER) AS quantity, try_cast(json_extract_string("after", '$.unit_price') AS DECIMAL(10,2)) AS unit_price
  FROM @valid_log@ v WHERE table_name = 'order_items' ),
state AS (
  SELECT id, order_id, product_id, quantity, unit_price, -9223372036854775808 AS seq, 's' AS op FROM order_items
  UNION ALL SELECT id, order_id, product_id, quantity, unit_price, seq, op FROM ch)
SELECT id, order_id, product_id, quantity, unit_price FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC) AS rn FROM state)
WHERE rn = 1 AND op <> 'd'
