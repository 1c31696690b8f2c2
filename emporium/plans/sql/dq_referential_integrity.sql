SELECT 'orders with missing customer_key' AS check_name, count(*) AS violations FROM fact_orders f
    WHERE f.customer_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_customers d WHERE d.customer_key = f.customer_key)
UNION ALL SELECT 'order_items with missing product_key', count(*) FROM fact_order_items f
    WHERE f.product_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_products d WHERE d.product_key = f.product_key)
UNION ALL SELECT 'order_items with missing seller_key', count(*) FROM fact_order_items f
    WHERE f.seller_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_sellers d WHERE d.seller_key = f.seller_key)
