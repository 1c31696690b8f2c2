SELECT 'dim_customers' AS tbl, count(*) AS row_count FROM dim_customers
UNION ALL SELECT 'dim_products' AS tbl, count(*) AS row_count FROM dim_products
UNION ALL SELECT 'dim_sellers' AS tbl, count(*) AS row_count FROM dim_sellers
UNION ALL SELECT 'dim_date' AS tbl, count(*) AS row_count FROM dim_date
UNION ALL SELECT 'dim_geography' AS tbl, count(*) AS row_count FROM dim_geography
UNION ALL SELECT 'fact_orders' AS tbl, count(*) AS row_count FROM fact_orders
UNION ALL SELECT 'fact_order_items' AS tbl, count(*) AS row_count FROM fact_order_items
UNION ALL SELECT 'fact_payments' AS tbl, count(*) AS row_count FROM fact_payments
UNION ALL SELECT 'fact_reviews' AS tbl, count(*) AS row_count FROM fact_reviews
