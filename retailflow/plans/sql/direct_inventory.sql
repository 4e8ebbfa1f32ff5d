SELECT product_id, warehouse_id, quantity, updated_at FROM (
  SELECT msg_key, try_cast(json_extract_string(value, '$.product_id') AS BIGINT) AS product_id, json_extract_string(value, '$.warehouse_id') AS warehouse_id, try_cast(json_extract_string(value, '$.quantity') AS INTEGER) AS quantity, coalesce(coalesce(CASE WHEN regexp_matches(json_extract_string(value, '$.updated_at'), '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?$') THEN try_cast(json_extract_string(value, '$.updated_at') AS TIMESTAMPTZ) END, CASE WHEN try_cast(json_extract_string(value, '$.updated_at') AS DECIMAL(38,6)) IS NOT NULL THEN timezone('UTC', epoch_ms(trunc(try_cast(json_extract_string(value, '$.updated_at') AS DECIMAL(38,6)))::BIGINT)) END), TIMESTAMPTZ '1970-01-01 00:00:00+00') AS updated_at,
         row_number() OVER (PARTITION BY msg_key ORDER BY kafka_partition DESC, kafka_offset DESC) AS rn
  FROM topic_messages
  WHERE topic = 'cdc.shop.inventory' AND value IS NOT NULL AND CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END)
WHERE rn = 1
