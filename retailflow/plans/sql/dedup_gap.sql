SELECT topic, count(*) AS before_rows, count(DISTINCT msg_key) AS after_rows,
       count(*) - count(DISTINCT msg_key) AS gap
FROM topic_messages WHERE value IS NOT NULL AND CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END GROUP BY topic
