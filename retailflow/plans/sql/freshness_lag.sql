WITH paths(path) AS (VALUES ('maintained_view'), ('olap_via_views'), ('olap_direct')),
firsts AS (SELECT probe_id, path, min(seen_ts) AS first_seen_ts FROM probe_arrivals GROUP BY 1, 2),
r AS (
  SELECT c.probe_id, p.path, c.commit_ts, f.first_seen_ts,
         greatest((epoch_us(f.first_seen_ts) - epoch_us(c.commit_ts)) / 1000.0, 0.0) AS raw
  FROM probe_commits c CROSS JOIN paths p LEFT JOIN firsts f ON f.probe_id = c.probe_id AND f.path = p.path)
SELECT probe_id, path, commit_ts, first_seen_ts,
       CASE WHEN first_seen_ts IS NULL OR raw > 30000 THEN 30000.0 ELSE raw END AS lag_ms,
       first_seen_ts IS NULL OR raw > 30000 AS timed_out
FROM r
