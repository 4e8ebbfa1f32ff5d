WITH classes(query, query_class) AS (VALUES
  ('inventory_lookup', 'operational'), ('customer_orders', 'operational'), ('product_performance', 'operational'),
  ('revenue_histogram', 'analytical'), ('cross_dimensional', 'analytical'), ('cohort_retention', 'analytical')),
path_order(path, pos) AS (VALUES ('base_oltp', 0), ('maintained_view', 1), ('olap_via_views', 2), ('olap_direct', 3)),
s AS (SELECT * FROM @latency_stats@ x WHERE avg_ms IS NOT NULL),
p AS (
  SELECT c.query_class, s.path, count(DISTINCT s.query) AS n, sum(s.avg_ms) AS summed_response_ms,
         min(s.avg_ms) AS min_avg_ms, max(s.avg_ms) AS max_avg_ms
  FROM s JOIN classes c ON c.query = s.query GROUP BY 1, 2
  HAVING count(DISTINCT s.query) = 3)
SELECT query_class, path AS best_path, summed_response_ms, min_avg_ms, max_avg_ms FROM (
  SELECT p.*, row_number() OVER (PARTITION BY query_class ORDER BY summed_response_ms, coalesce(o.pos, 4), p.path) AS rn
  FROM p LEFT JOIN path_order o ON o.path = p.path) WHERE rn = 1
