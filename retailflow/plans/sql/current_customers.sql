WITH ch AS (
  SELECT seq, op, try_cast(json_extract_string(row_key, '$.id') AS BIGINT) AS id, json_extract_string("after", '$.email') AS email, json_extract_string("after", '$.name') AS name, json_extract_string("after", '$.tier') AS tier, coalesce(CASE WHEN regexp_matches(json_extract_string("after", '$.created_at'), '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?$') THEN try_cast(json_extract_string("after", '$.created_at') AS TIMESTAMPTZ) END, CASE WHEN try_cast(json_extract_string("after", '$.created_at') AS DECIMAL(38,6)) IS NOT NULL THEN timezone('UTC', epoch_ms(trunc(try_cast(json_extract_string("after", '$.created_at') AS DECIMAL(38,6)))::BIGINT)) END) AS created_at
  FROM @valid_log@ v WHERE table_name = 'customers' ),
state AS (
  SELECT id, email, name, tier, created_at, -9223372036854775808 AS seq, 's' AS op FROM customers
  UNION ALL SELECT id, email, name, tier, created_at, seq, op FROM ch)
SELECT id, email, name, tier, created_at FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC) AS rn FROM state)
WHERE rn = 1 AND op <> 'd'
