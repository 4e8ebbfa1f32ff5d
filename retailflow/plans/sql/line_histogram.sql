SELECT (floor(subtotal / 50) * 50)::DOUBLE AS bucket_start, count(*) AS line_count,
       sum(subtotal)::DOUBLE AS bucket_revenue
FROM @order_detail_exact@ x GROUP BY 1
