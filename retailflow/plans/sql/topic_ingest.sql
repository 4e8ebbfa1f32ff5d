WITH k AS (
  SELECT topic, msg_key,
         CASE WHEN value IS NULL THEN 'tombstone'
              WHEN CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END THEN 'decoded'
              ELSE 'broken' END AS kind
  FROM topic_messages)
SELECT topic, count(*) AS messages, count(*) FILTER (WHERE kind = 'decoded') AS decoded,
       count(*) FILTER (WHERE kind = 'tombstone') AS tombstones, count(*) FILTER (WHERE kind = 'broken') AS broken,
       count(DISTINCT msg_key) FILTER (WHERE kind = 'decoded') AS distinct_keys
FROM k GROUP BY topic
