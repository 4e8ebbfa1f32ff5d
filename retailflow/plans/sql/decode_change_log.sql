SELECT seq, txn_id, commit_ts, table_name, op, row_key AS key_text, NOT (CASE WHEN json_valid(row_key) THEN json_type(row_key) = 'OBJECT' ELSE false END AND ("before" IS NULL OR CASE WHEN json_valid("before") THEN json_type("before") = 'OBJECT' ELSE false END) AND ("after" IS NULL OR CASE WHEN json_valid("after") THEN json_type("after") = 'OBJECT' ELSE false END)) AS broken, copies
FROM @distinct_log@ l
