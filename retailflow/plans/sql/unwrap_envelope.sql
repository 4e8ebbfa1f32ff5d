SELECT seq, try_cast(json_extract_string("after", '$.id') AS BIGINT) AS id, try_cast(json_extract_string("after", '$.customer_id') AS BIGINT) AS customer_id, json_extract_string("after", '$.status') AS status, coalesce(CASE WHEN regexp_matches(json_extract_string("after", '$.created_at'), '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?$') THEN try_cast(json_extract_string("after", '$.created_at') AS TIMESTAMPTZ) END, CASE WHEN try_cast(json_extract_string("after", '$.created_at') AS DECIMAL(38,6)) IS NOT NULL THEN timezone('UTC', epoch_ms(trunc(try_cast(json_extract_string("after", '$.created_at') AS DECIMAL(38,6)))::BIGINT)) END) AS created_at, coalesce(CASE WHEN regexp_matches(json_extract_string("after", '$.updated_at'), '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?$') THEN try_cast(json_extract_string("after", '$.updated_at') AS TIMESTAMPTZ) END, CASE WHEN try_cast(json_extract_string("after", '$.updated_at') AS DECIMAL(38,6)) IS NOT NULL THEN timezone('UTC', epoch_ms(trunc(try_cast(json_extract_string("after", '$.updated_at') AS DECIMAL(38,6)))::BIGINT)) END) AS updated_at
FROM @distinct_log@ l
WHERE table_name = 'shop_orders' AND op IN ('c', 'u') AND "after" IS NOT NULL AND CASE WHEN json_valid("after") THEN json_type("after") = 'OBJECT' ELSE false END
