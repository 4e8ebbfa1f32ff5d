SELECT id, email, name, tier, created_at FROM (
  SELECT msg_key, try_cast(json_extract_string(value, '$.id') AS BIGINT) AS id, json_extract_string(value, '$.email') AS email, json_extract_string(value, '$.name') AS name, json_extract_string(value, '$.tier') AS tier, coalesce(coalesce(CASE WHEN regexp_matches(json_extract_string(value, '$.created_at'), '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?$') THEN try_cast(json_extract_string(value, '$.created_at') AS TIMESTAMPTZ) END, CASE WHEN try_cast(json_extract_string(value, '$.created_at') AS DECIMAL(38,6)) IS NOT NULL THEN timezone('UTC', epoch_ms(trunc(try_cast(json_extract_string(value, '$.created_at') AS DECIMAL(38,6)))::BIGINT)) END), TIMESTAMPTZ '1970-01-01 00:00:00+00') AS created_at,
         row_number() OVER (PARTITION BY msg_key ORDER BY kafka_partition DESC, kafka_offset DESC) AS rn
  FROM topic_messages
  WHERE topic = 'cdc.shop.customers' AND value IS NOT NULL AND CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END)
WHERE rn = 1
