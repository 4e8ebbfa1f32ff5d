WITH old AS (SELECT bucket FROM @revenue_histogram@ x),
new AS (SELECT DISTINCT floor(order_total / 50) * 50 AS bucket FROM @current_summary_exact@ y
        WHERE order_created_at >= TIMESTAMPTZ '2025-01-15 00:00:00+00' - INTERVAL 90 DAY)
SELECT bucket, 'd' AS op FROM old WHERE bucket NOT IN (SELECT bucket::DOUBLE FROM new)
