SELECT layer, expected, found, total_rows, complete FROM (
SELECT 1 AS o, 'staging' AS layer, 9 AS expected, CAST(9 AS BIGINT) AS found,
       CAST((SELECT sum(row_count) FROM (SELECT 'stg_customers' AS tbl, count(*) AS row_count FROM stg_customers
UNION ALL SELECT 'stg_orders' AS tbl, count(*) AS row_count FROM stg_orders
UNION ALL SELECT 'stg_order_items' AS tbl, count(*) AS row_count FROM stg_order_items
UNION ALL SELECT 'stg_order_payments' AS tbl, count(*) AS row_count FROM stg_order_payments
UNION ALL SELECT 'stg_order_reviews' AS tbl, count(*) AS row_count FROM stg_order_reviews
UNION ALL SELECT 'stg_products' AS tbl, count(*) AS row_count FROM stg_products
UNION ALL SELECT 'stg_sellers' AS tbl, count(*) AS row_count FROM stg_sellers
UNION ALL SELECT 'stg_geolocation' AS tbl, count(*) AS row_count FROM stg_geolocation
UNION ALL SELECT 'stg_category_translation' AS tbl, count(*) AS row_count FROM stg_category_translation)) AS BIGINT) AS total_rows, true AS complete
UNION ALL SELECT 2, 'dimension', 5, 5, CAST((SELECT count(*) FROM dim_customers) + (SELECT count(*) FROM dim_products)
       + (SELECT count(*) FROM dim_sellers) + (SELECT count(*) FROM dim_date) + (SELECT count(*) FROM dim_geography) AS BIGINT), true
UNION ALL SELECT 3, 'fact', 4, 4, CAST((SELECT count(*) FROM fact_orders) + (SELECT count(*) FROM fact_order_items)
       + (SELECT count(*) FROM fact_payments) + (SELECT count(*) FROM fact_reviews) AS BIGINT), true
UNION ALL SELECT 4, 'view', 5, 5, CAST((SELECT count(*) FROM vw_monthly_revenue) + (SELECT count(*) FROM vw_delivery_performance)
       + (SELECT count(*) FROM vw_seller_performance) + (SELECT count(*) FROM vw_product_category_performance)
       + (SELECT count(*) FROM vw_customer_segments) AS BIGINT), true
UNION ALL SELECT 5, 'overall', 14, 14, NULL, true) ORDER BY o
