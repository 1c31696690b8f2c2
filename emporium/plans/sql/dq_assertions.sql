SELECT check_name, CAST(actual AS BIGINT) AS actual, expected,
       CASE WHEN expected = '> 0' THEN actual > 0 ELSE actual = 0 END AS passed
FROM (SELECT 'stg_customers has rows' AS check_name, count(*) AS actual, '> 0' AS expected FROM stg_customers
UNION ALL SELECT 'stg_orders has rows' AS check_name, count(*) AS actual, '> 0' AS expected FROM stg_orders
UNION ALL SELECT 'stg_order_items has rows' AS check_name, count(*) AS actual, '> 0' AS expected FROM stg_order_items
UNION ALL SELECT 'stg_order_payments has rows' AS check_name, count(*) AS actual, '> 0' AS expected FROM stg_order_payments
UNION ALL SELECT 'stg_order_reviews has rows' AS check_name, count(*) AS actual, '> 0' AS expected FROM stg_order_reviews
UNION ALL SELECT 'stg_products has rows' AS check_name, count(*) AS actual, '> 0' AS expected FROM stg_products
UNION ALL SELECT 'stg_sellers has rows' AS check_name, count(*) AS actual, '> 0' AS expected FROM stg_sellers
UNION ALL SELECT 'stg_geolocation has rows' AS check_name, count(*) AS actual, '> 0' AS expected FROM stg_geolocation
UNION ALL SELECT 'stg_category_translation rows' AS check_name, count(*) AS actual, '> 0' AS expected FROM stg_category_translation
UNION ALL SELECT 'dim_customers has rows' AS check_name, count(*) AS actual, '> 0' AS expected FROM dim_customers
UNION ALL SELECT 'dim_products has rows' AS check_name, count(*) AS actual, '> 0' AS expected FROM dim_products
UNION ALL SELECT 'dim_sellers has rows' AS check_name, count(*) AS actual, '> 0' AS expected FROM dim_sellers
UNION ALL SELECT 'dim_date has rows' AS check_name, count(*) AS actual, '> 0' AS expected FROM dim_date
UNION ALL SELECT 'dim_geography has rows' AS check_name, count(*) AS actual, '> 0' AS expected FROM dim_geography
UNION ALL SELECT 'fact_orders has rows' AS check_name, count(*) AS actual, '> 0' AS expected FROM fact_orders
UNION ALL SELECT 'fact_order_items has rows' AS check_name, count(*) AS actual, '> 0' AS expected FROM fact_order_items
UNION ALL SELECT 'fact_payments has rows' AS check_name, count(*) AS actual, '> 0' AS expected FROM fact_payments
UNION ALL SELECT 'fact_reviews has rows' AS check_name, count(*) AS actual, '> 0' AS expected FROM fact_reviews
UNION ALL SELECT 'vw_monthly_revenue has rows' AS check_name, count(*) AS actual, '> 0' AS expected FROM vw_monthly_revenue
UNION ALL SELECT 'vw_delivery_performance has rows' AS check_name, count(*) AS actual, '> 0' AS expected FROM vw_delivery_performance
UNION ALL SELECT 'vw_seller_performance has rows' AS check_name, count(*) AS actual, '> 0' AS expected FROM vw_seller_performance
UNION ALL SELECT 'vw_product_category_performance rows' AS check_name, count(*) AS actual, '> 0' AS expected FROM vw_product_category_performance
UNION ALL SELECT 'vw_customer_segments has rows' AS check_name, count(*) AS actual, '> 0' AS expected FROM vw_customer_segments
UNION ALL SELECT 'No orphan fact_orders.customer_key', count(*), '= 0' FROM fact_orders f WHERE f.customer_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_customers d WHERE d.customer_key = f.customer_key)
UNION ALL SELECT 'No negative payment values', count(*), '= 0' FROM fact_payments WHERE payment_value < 0
UNION ALL SELECT 'All review scores 1-5', count(*), '= 0' FROM fact_reviews WHERE review_score < 1 OR review_score > 5)
