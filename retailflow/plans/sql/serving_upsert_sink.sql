WITH old AS (SELECT * FROM @order_summary@ x),
new AS (SELECT order_id, customer_id, status, order_created_at, order_updated_at, customer_tier,
               order_total::DOUBLE AS order_total, total_items, line_item_count
        FROM @current_summary_exact@ y)
SELECT coalesce(n.order_id, o.order_id) AS order_id, CASE WHEN n.order_id IS NULL THEN 'd' ELSE 'u' END AS op,
       n.status, n.order_total, n.total_items, n.line_item_count
FROM old o FULL OUTER JOIN new n ON n.order_id = o.order_id
WHERE n.order_id IS NULL OR o.order_id IS NULL
   OR (o.customer_id, o.status, o.order_created_at, o.order_updated_at, o.customer_tier, o.order_total,
       o.total_items, o.line_item_count)
      IS DISTINCT FROM (n.customer_id, n.status, n.order_created_at, n.order_updated_at, n.customer_tier,
       n.order_total, n.total_items, n.line_item_count)
