WITH s AS (SELECT * FROM @latency_stats@ x WHERE runs > 0),
f AS (SELECT path, median_ms FROM @freshness_summary@ y),
w AS (SELECT DISTINCT query, path, interval_ms FROM refresh_intervals),
r AS (
  SELECT s.query, s.path,
         CASE WHEN s.path = 'base_oltp' THEN 0.0 ELSE coalesce(f.median_ms, 0.0) END AS freshness_ms,
         coalesce(w.interval_ms / 2.0, 0.0) AS batch_wait_ms, s.avg_ms AS response_ms
  FROM s LEFT JOIN f ON f.path = s.path LEFT JOIN w ON w.query = s.query AND w.path = s.path)
SELECT *, freshness_ms + batch_wait_ms + response_ms AS reaction_ms,
       (rank() OVER (PARTITION BY query ORDER BY freshness_ms + batch_wait_ms + response_ms))::INTEGER AS reaction_rank
FROM r
