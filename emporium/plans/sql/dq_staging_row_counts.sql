SELECT 'stg_customers' AS tbl, count(*) AS row_count FROM stg_customers
UNION ALL SELECT 'stg_orders' AS tbl, count(*) AS row_count FROM stg_orders
UNION ALL SELECT 'stg_order_items' AS tbl, count(*) AS row_count FROM stg_order_items
UNION ALL SELECT 'stg_order_payments' AS tbl, count(*) AS row_count FROM stg_order_payments
UNION ALL SELECT 'stg_order_reviews' AS tbl, count(*) AS row_count FROM stg_order_reviews
UNION ALL SELECT 'stg_products' AS tbl, count(*) AS row_count FROM stg_products
UNION ALL SELECT 'stg_sellers' AS tbl, count(*) AS row_count FROM stg_sellers
UNION ALL SELECT 'stg_geolocation' AS tbl, count(*) AS row_count FROM stg_geolocation
UNION ALL SELECT 'stg_category_translation' AS tbl, count(*) AS row_count FROM stg_category_translation
