WITH f AS (
  SELECT probe_id,
         min(seen_ts) FILTER (WHERE path = 'maintained_view') AS v,
         min(seen_ts) FILTER (WHERE path = 'olap_via_views') AS ov,
         min(seen_ts) FILTER (WHERE path = 'olap_direct') AS od
  FROM probe_arrivals GROUP BY probe_id)
SELECT c.probe_id, c.commit_ts, f.v AS view_seen_ts, f.ov AS olap_via_views_seen_ts, f.od AS olap_direct_seen_ts,
       (epoch_us(f.v) - epoch_us(c.commit_ts)) / 1000.0 AS view_lag_ms,
       (epoch_us(f.ov) - epoch_us(f.v)) / 1000.0 AS view_to_olap_ms
FROM probe_commits c LEFT JOIN f ON f.probe_id = c.probe_id
