SELECT seq, any_value(txn_id) AS txn_id, any_value(commit_ts) AS commit_ts,
       any_value(table_name) AS table_name, any_value(op) AS op, any_value(row_key) AS row_key,
       any_value("before") AS "before", any_value("after") AS "after", count(*) AS copies
FROM change_log GROUP BY seq
