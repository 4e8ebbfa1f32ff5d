WITH old AS (SELECT * FROM @order_summary@ x),
new AS (SELECT order_id, customer_id, status, order_created_at, order_updated_at, customer_tier,
               order_total::DOUBLE AS order_total, total_items, line_item_count
        FROM @current_summary_exact@ y),
added AS (SELECT * FROM new EXCEPT ALL SELECT * FROM old),
removed AS (SELECT * FROM old EXCEPT ALL SELECT * FROM new)
SELECT order_id, 1 AS diff, customer_id, status, order_created_at, order_updated_at, customer_tier,
       order_total, total_items, line_item_count FROM added
UNION ALL
SELECT order_id, -1 AS diff, customer_id, status, order_created_at, order_updated_at, customer_tier,
       order_total, total_items, line_item_count FROM removed
