SELECT query, path, count(seconds) AS runs, count(*) FILTER (WHERE seconds IS NULL) AS failed_runs,
       avg(seconds * 1000) AS avg_ms, quantile_cont(seconds * 1000, 0.9) AS p90_ms, max(seconds * 1000) AS max_ms
FROM query_timings GROUP BY query, path
