WITH ch AS (
  SELECT seq, op, try_cast(json_extract_string(row_key, '$.product_id') AS BIGINT) AS product_id, json_extract_string(row_key, '$.warehouse_id') AS warehouse_id, try_cast(json_extract_string("after", '$.quantity') AS INTEGER) AS quantity, coalesce(CASE WHEN regexp_matches(json_extract_string("after", '$.updated_at'), '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?$') THEN try_cast(json_extract_string("after", '$.updated_at') AS TIMESTAMPTZ) END, CASE WHEN try_cast(json_extract_string("after", '$.updated_at') AS DECIMAL(38,6)) IS NOT NULL THEN timezone('UTC', epoch_ms(trunc(try_cast(json_extract_string("after", '$.updated_at') AS DECIMAL(38,6)))::BIGINT)) END) AS updated_at
  FROM @valid_log@ v WHERE table_name = 'inventory' ),
state AS (
  SELECT product_id, warehouse_id, quantity, updated_at, -9223372036854775808 AS seq, 's' AS op FROM inventory
  UNION ALL SELECT product_id, warehouse_id, quantity, updated_at, seq, op FROM ch)
SELECT product_id, warehouse_id, quantity, updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id, warehouse_id ORDER BY seq DESC) AS rn FROM state)
WHERE rn = 1 AND op <> 'd'
