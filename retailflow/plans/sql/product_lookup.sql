SELECT sku, category, total_units_sold, total_revenue, buyer_count, repeat_buyer_count,
       repeat_buyer_rate, category_sales_rank
FROM @product_performance@ x WHERE sku = @first_sku@
