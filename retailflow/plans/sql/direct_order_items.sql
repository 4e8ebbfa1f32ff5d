SELECT id, order_id, product_id, quantity, unit_price FROM (
  SELECT msg_key, try_cast(json_extract_string(value, '$.id') AS BIGINT) AS id, try_cast(json_extract_string(value, '$.order_id') AS BIGINT) AS order_id, try_cast(json_extract_string(value, '$.product_id') AS BIGINT) AS product_id, try_cast(json_extract_string(value, '$.quantity') AS INTEGER) AS quantity, try_cast(json_extract_string(value, '$.unit_price') AS DECIMAL(10,2)) AS unit_price,
         row_number() OVER (PARTITION BY msg_key ORDER BY kafka_partition DESC, kafka_offset DESC) AS rn
  FROM topic_messages
  WHERE topic = 'cdc.shop.order_items' AND value IS NOT NULL AND CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END)
WHERE rn = 1
