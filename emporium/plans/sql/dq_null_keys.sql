SELECT 'fact_orders.customer_key IS NULL' AS check_name, count(*) FILTER (WHERE customer_key IS NULL) AS null_count FROM fact_orders
UNION ALL SELECT 'fact_order_items.product_key IS NULL', count(*) FILTER (WHERE product_key IS NULL) FROM fact_order_items
UNION ALL SELECT 'fact_order_items.seller_key IS NULL', count(*) FILTER (WHERE seller_key IS NULL) FROM fact_order_items
