WITH ch AS (
  SELECT seq, op, try_cast(json_extract_string(row_key, '$.id') AS BIGINT) AS id, try_cast(json_extract_string("after", '$.customer_id') AS BIGINT) AS customer_id, json_extract_string("after", '$.status') AS status, coalesce(CASE WHEN regexp_matches(json_extract_string("after", '$.created_at'), '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?$') THEN try_cast(json_extract_string("after", '$.created_at') AS TIMESTAMPTZ) END, CASE WHEN try_cast(json_extract_string("after", '$.created_at') AS DECIMAL(38,6)) IS NOT NULL THEN timezone('UTC', epoch_ms(trunc(try_cast(json_extract_string("after", '$.created_at') AS DECIMAL(38,6)))::BIGINT)) END) AS created_at, coalesce(CASE WHEN regexp_matches(json_extract_string("after", '$.updated_at'), '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?$') THEN try_cast(json_extract_string("after", '$.updated_at') AS TIMESTAMPTZ) END, CASE WHEN try_cast(json_extract_string("after", '$.updated_at') AS DECIMAL(38,6)) IS NOT NULL THEN timezone('UTC', epoch_ms(trunc(try_cast(json_extract_string("after", '$.updated_at') AS DECIMAL(38,6)))::BIGINT)) END) AS updated_at
  FROM @valid_log@ v WHERE table_name = 'shop_orders' ),
state AS (
  SELECT id, customer_id, status, created_at, updated_at, -9223372036854775808 AS seq, 's' AS op FROM shop_orders
  UNION ALL SELECT id, customer_id, status, created_at, updated_at, seq, op FROM ch)
SELECT id, customer_id, status, created_at, updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC) AS rn FROM state)
WHERE rn = 1 AND op <> 'd'
