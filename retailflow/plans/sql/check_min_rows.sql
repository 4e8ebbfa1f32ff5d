SELECT 'sales_by_dim_rows' AS check_name, count(*) >= 50 AS passed, count(*)::DOUBLE AS measured FROM @sales_by_dim@ x
UNION ALL SELECT 'histogram_buckets', count(*) >= 5, count(*)::DOUBLE FROM @revenue_histogram@ y
UNION ALL SELECT 'order_detail_categories', count(DISTINCT category) >= 3, count(DISTINCT category)::DOUBLE FROM @order_detail_exact@ z
