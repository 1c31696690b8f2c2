SELECT 'stg_customers' AS tbl, 'primary key duplicates' AS constraint_name, CAST(count(*) - count(DISTINCT (customer_id)) AS BIGINT) AS violations FROM stg_customers
UNION ALL SELECT 'stg_customers', 'primary key nulls', CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) FROM stg_customers
UNION ALL SELECT 'stg_orders' AS tbl, 'primary key duplicates' AS constraint_name, CAST(count(*) - count(DISTINCT (order_id)) AS BIGINT) AS violations FROM stg_orders
UNION ALL SELECT 'stg_orders', 'primary key nulls', CAST(count(*) FILTER (WHERE order_id IS NULL) AS BIGINT) FROM stg_orders
UNION ALL SELECT 'stg_order_items' AS tbl, 'primary key duplicates' AS constraint_name, CAST(count(*) - count(DISTINCT (order_id, order_item_id)) AS BIGINT) AS violations FROM stg_order_items
UNION ALL SELECT 'stg_order_items', 'primary key nulls', CAST(count(*) FILTER (WHERE order_id IS NULL OR order_item_id IS NULL) AS BIGINT) FROM stg_order_items
UNION ALL SELECT 'stg_order_payments' AS tbl, 'primary key duplicates' AS constraint_name, CAST(count(*) - count(DISTINCT (order_id, payment_sequential)) AS BIGINT) AS violations FROM stg_order_payments
UNION ALL SELECT 'stg_order_payments', 'primary key nulls', CAST(count(*) FILTER (WHERE order_id IS NULL OR payment_sequential IS NULL) AS BIGINT) FROM stg_order_payments
UNION ALL SELECT 'stg_order_reviews' AS tbl, 'primary key duplicates' AS constraint_name, CAST(count(*) - count(DISTINCT (review_id)) AS BIGINT) AS violations FROM stg_order_reviews
UNION ALL SELECT 'stg_order_reviews', 'primary key nulls', CAST(count(*) FILTER (WHERE review_id IS NULL) AS BIGINT) FROM stg_order_reviews
UNION ALL SELECT 'stg_products' AS tbl, 'primary key duplicates' AS constraint_name, CAST(count(*) - count(DISTINCT (product_id)) AS BIGINT) AS violations FROM stg_products
UNION ALL SELECT 'stg_products', 'primary key nulls', CAST(count(*) FILTER (WHERE product_id IS NULL) AS BIGINT) FROM stg_products
UNION ALL SELECT 'stg_sellers' AS tbl, 'primary key duplicates' AS constraint_name, CAST(count(*) - count(DISTINCT (seller_id)) AS BIGINT) AS violations FROM stg_sellers
UNION ALL SELECT 'stg_sellers', 'primary key nulls', CAST(count(*) FILTER (WHERE seller_id IS NULL) AS BIGINT) FROM stg_sellers
UNION ALL SELECT 'stg_category_translation' AS tbl, 'primary key duplicates' AS constraint_name, CAST(count(*) - count(DISTINCT (product_category_name)) AS BIGINT) AS violations FROM stg_category_translation
UNION ALL SELECT 'stg_category_translation', 'primary key nulls', CAST(count(*) FILTER (WHERE product_category_name IS NULL) AS BIGINT) FROM stg_category_translation
UNION ALL SELECT 'dim_customers' AS tbl, 'primary key duplicates' AS constraint_name, CAST(count(*) - count(DISTINCT (customer_key)) AS BIGINT) AS violations FROM dim_customers
UNION ALL SELECT 'dim_customers', 'primary key nulls', CAST(count(*) FILTER (WHERE customer_key IS NULL) AS BIGINT) FROM dim_customers
UNION ALL SELECT 'dim_products' AS tbl, 'primary key duplicates' AS constraint_name, CAST(count(*) - count(DISTINCT (product_key)) AS BIGINT) AS violations FROM dim_products
UNION ALL SELECT 'dim_products', 'primary key nulls', CAST(count(*) FILTER (WHERE product_key IS NULL) AS BIGINT) FROM dim_products
UNION ALL SELECT 'dim_sellers' AS tbl, 'primary key duplicates' AS constraint_name, CAST(count(*) - count(DISTINCT (seller_key)) AS BIGINT) AS violations FROM dim_sellers
UNION ALL SELECT 'dim_sellers', 'primary key nulls', CAST(count(*) FILTER (WHERE seller_key IS NULL) AS BIGINT) FROM dim_sellers
UNION ALL SELECT 'dim_date' AS tbl, 'primary key duplicates' AS constraint_name, CAST(count(*) - count(DISTINCT (date_key)) AS BIGINT) AS violations FROM dim_date
UNION ALL SELECT 'dim_date', 'primary key nulls', CAST(count(*) FILTER (WHERE date_key IS NULL) AS BIGINT) FROM dim_date
UNION ALL SELECT 'dim_geography' AS tbl, 'primary key duplicates' AS constraint_name, CAST(count(*) - count(DISTINCT (geo_key)) AS BIGINT) AS violations FROM dim_geography
UNION ALL SELECT 'dim_geography', 'primary key nulls', CAST(count(*) FILTER (WHERE geo_key IS NULL) AS BIGINT) FROM dim_geography
UNION ALL SELECT 'fact_orders' AS tbl, 'primary key duplicates' AS constraint_name, CAST(count(*) - count(DISTINCT (order_key)) AS BIGINT) AS violations FROM fact_orders
UNION ALL SELECT 'fact_orders', 'primary key nulls', CAST(count(*) FILTER (WHERE order_key IS NULL) AS BIGINT) FROM fact_orders
UNION ALL SELECT 'fact_order_items' AS tbl, 'primary key duplicates' AS constraint_name, CAST(count(*) - count(DISTINCT (item_key)) AS BIGINT) AS violations FROM fact_order_items
UNION ALL SELECT 'fact_order_items', 'primary key nulls', CAST(count(*) FILTER (WHERE item_key IS NULL) AS BIGINT) FROM fact_order_items
UNION ALL SELECT 'fact_payments' AS tbl, 'primary key duplicates' AS constraint_name, CAST(count(*) - count(DISTINCT (payment_key)) AS BIGINT) AS violations FROM fact_payments
UNION ALL SELECT 'fact_payments', 'primary key nulls', CAST(count(*) FILTER (WHERE payment_key IS NULL) AS BIGINT) FROM fact_payments
UNION ALL SELECT 'fact_reviews' AS tbl, 'primary key duplicates' AS constraint_name, CAST(count(*) - count(DISTINCT (review_key)) AS BIGINT) AS violations FROM fact_reviews
UNION ALL SELECT 'fact_reviews', 'primary key nulls', CAST(count(*) FILTER (WHERE review_key IS NULL) AS BIGINT) FROM fact_reviews
UNION ALL SELECT 'dim_customers', 'unique duplicates', CAST(count(*) - count(DISTINCT (customer_id)) AS BIGINT) FROM dim_customers
UNION ALL SELECT 'dim_products', 'unique duplicates', CAST(count(*) - count(DISTINCT (product_id)) AS BIGINT) FROM dim_products
UNION ALL SELECT 'dim_sellers', 'unique duplicates', CAST(count(*) - count(DISTINCT (seller_id)) AS BIGINT) FROM dim_sellers
UNION ALL SELECT 'dim_geography', 'unique duplicates', CAST(count(*) - count(DISTINCT (zip_code_prefix)) AS BIGINT) FROM dim_geography
UNION ALL SELECT 'fact_orders', 'unique duplicates', CAST(count(*) - count(DISTINCT (order_id)) AS BIGINT) FROM fact_orders
UNION ALL SELECT 'fact_order_items', 'unique duplicates', CAST(count(*) - count(DISTINCT (order_id, order_item_id)) AS BIGINT) FROM fact_order_items
UNION ALL SELECT 'fact_payments', 'unique duplicates', CAST(count(*) - count(DISTINCT (order_id, payment_sequential)) AS BIGINT) FROM fact_payments
UNION ALL SELECT 'fact_reviews', 'unique duplicates', CAST(count(*) - count(DISTINCT (review_id)) AS BIGINT) FROM fact_reviews
