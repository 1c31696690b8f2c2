SELECT tbl, CAST(raw_rows AS BIGINT) AS raw_rows, CAST(loaded_rows AS BIGINT) AS loaded_rows,
       CAST(raw_rows - loaded_rows AS BIGINT) AS dropped_rows, CAST(raw_rows - distinct_rows AS BIGINT) AS exact_repeats
FROM (
    SELECT 'stg_customers' AS tbl, (SELECT count(*) FROM raw_customers) AS raw_rows,
           (SELECT count(*) FROM stg_customers) AS loaded_rows,
           (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_customers)) AS distinct_rows
    UNION ALL SELECT 'stg_orders', (SELECT count(*) FROM raw_orders), (SELECT count(*) FROM stg_orders),
           (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_orders))
    UNION ALL SELECT 'stg_order_items', (SELECT count(*) FROM raw_order_items), (SELECT count(*) FROM stg_order_items),
           (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_order_items))
    UNION ALL SELECT 'stg_order_payments', (SELECT count(*) FROM raw_order_payments), (SELECT count(*) FROM stg_order_payments),
           (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_order_payments))
    UNION ALL SELECT 'stg_order_reviews', (SELECT count(*) FROM raw_order_reviews), (SELECT count(*) FROM stg_order_reviews),
           (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_order_reviews))
    UNION ALL SELECT 'stg_products', (SELECT count(*) FROM raw_products), (SELECT count(*) FROM stg_products),
           (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_products))
    UNION ALL SELECT 'stg_sellers', (SELECT count(*) FROM raw_sellers), (SELECT count(*) FROM stg_sellers),
           (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_sellers))
    UNION ALL SELECT 'stg_geolocation', (SELECT count(*) FROM raw_geolocation), (SELECT count(*) FROM raw_geolocation),
           (SELECT count(*) FROM raw_geolocation)
    UNION ALL SELECT 'stg_category_translation', (SELECT count(*) FROM raw_category_translation),
           (SELECT count(*) FROM stg_category_translation),
           (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_category_translation)))
