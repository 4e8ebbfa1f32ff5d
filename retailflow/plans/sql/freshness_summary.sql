SELECT path, count(*) AS samples, quantile_cont(lag_ms, 0.5) AS median_ms, avg(lag_ms) AS mean_ms,
       min(lag_ms) AS min_ms, max(lag_ms) AS max_ms, count(*) FILTER (WHERE timed_out) AS timeouts
FROM @freshness_lag@ x GROUP BY path
