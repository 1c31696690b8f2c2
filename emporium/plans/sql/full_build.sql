SELECT 'staging row counts' AS section, tbl AS check_name, CAST(row_count AS BIGINT) AS value FROM (SELECT 'stg_customers' AS tbl, count(*) AS row_count FROM stg_customers
UNION ALL SELECT 'stg_orders' AS tbl, count(*) AS row_count FROM stg_orders
UNION ALL SELECT 'stg_order_items' AS tbl, count(*) AS row_count FROM stg_order_items
UNION ALL SELECT 'stg_order_payments' AS tbl, count(*) AS row_count FROM stg_order_payments
UNION ALL SELECT 'stg_order_reviews' AS tbl, count(*) AS row_count FROM stg_order_reviews
UNION ALL SELECT 'stg_products' AS tbl, count(*) AS row_count FROM stg_products
UNION ALL SELECT 'stg_sellers' AS tbl, count(*) AS row_count FROM stg_sellers
UNION ALL SELECT 'stg_geolocation' AS tbl, count(*) AS row_count FROM stg_geolocation
UNION ALL SELECT 'stg_category_translation' AS tbl, count(*) AS row_count FROM stg_category_translation)
UNION ALL SELECT 'warehouse row counts' AS section, tbl AS check_name, CAST(row_count AS BIGINT) AS value FROM (SELECT 'dim_customers' AS tbl, count(*) AS row_count FROM dim_customers
UNION ALL SELECT 'dim_products' AS tbl, count(*) AS row_count FROM dim_products
UNION ALL SELECT 'dim_sellers' AS tbl, count(*) AS row_count FROM dim_sellers
UNION ALL SELECT 'dim_date' AS tbl, count(*) AS row_count FROM dim_date
UNION ALL SELECT 'dim_geography' AS tbl, count(*) AS row_count FROM dim_geography
UNION ALL SELECT 'fact_orders' AS tbl, count(*) AS row_count FROM fact_orders
UNION ALL SELECT 'fact_order_items' AS tbl, count(*) AS row_count FROM fact_order_items
UNION ALL SELECT 'fact_payments' AS tbl, count(*) AS row_count FROM fact_payments
UNION ALL SELECT 'fact_reviews' AS tbl, count(*) AS row_count FROM fact_reviews)
UNION ALL SELECT 'null checks' AS section, check_name AS check_name, CAST(null_count AS BIGINT) AS value FROM (SELECT 'fact_orders.customer_key IS NULL' AS check_name, count(*) FILTER (WHERE customer_key IS NULL) AS null_count FROM fact_orders
UNION ALL SELECT 'fact_order_items.product_key IS NULL', count(*) FILTER (WHERE product_key IS NULL) FROM fact_order_items
UNION ALL SELECT 'fact_order_items.seller_key IS NULL', count(*) FILTER (WHERE seller_key IS NULL) FROM fact_order_items)
UNION ALL SELECT 'referential integrity' AS section, check_name AS check_name, CAST(violations AS BIGINT) AS value FROM (SELECT 'orders with missing customer_key' AS check_name, count(*) AS violations FROM fact_orders f
    WHERE f.customer_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_customers d WHERE d.customer_key = f.customer_key)
UNION ALL SELECT 'order_items with missing product_key', count(*) FROM fact_order_items f
    WHERE f.product_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_products d WHERE d.product_key = f.product_key)
UNION ALL SELECT 'order_items with missing seller_key', count(*) FROM fact_order_items f
    WHERE f.seller_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_sellers d WHERE d.seller_key = f.seller_key))
UNION ALL SELECT 'business rules' AS section, check_name AS check_name, CAST(violations AS BIGINT) AS value FROM (SELECT 'orders with negative total_amount' AS check_name, count(*) FILTER (WHERE total_amount < 0) AS violations FROM fact_orders
UNION ALL SELECT 'payments with negative value', count(*) FILTER (WHERE payment_value < 0) FROM fact_payments
UNION ALL SELECT 'reviews with score out of range (1-5)', count(*) FILTER (WHERE review_score < 1 OR review_score > 5) FROM fact_reviews)
