SELECT 'stg_orders' AS tbl, 'order_purchase_timestamp' AS column_name, CAST(count(*) FILTER (WHERE coalesce(order_purchase_timestamp, '') <> '' AND try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') IS NULL) AS BIGINT) AS rejected FROM raw_orders
UNION ALL SELECT 'stg_orders' AS tbl, 'order_approved_at' AS column_name, CAST(count(*) FILTER (WHERE coalesce(order_approved_at, '') <> '' AND try_strptime(order_approved_at, '%Y-%m-%d %H:%M:%S') IS NULL) AS BIGINT) AS rejected FROM raw_orders
UNION ALL SELECT 'stg_orders' AS tbl, 'order_delivered_carrier_date' AS column_name, CAST(count(*) FILTER (WHERE coalesce(order_delivered_carrier_date, '') <> '' AND try_strptime(order_delivered_carrier_date, '%Y-%m-%d %H:%M:%S') IS NULL) AS BIGINT) AS rejected FROM raw_orders
UNION ALL SELECT 'stg_orders' AS tbl, 'order_delivered_customer_date' AS column_name, CAST(count(*) FILTER (WHERE coalesce(order_delivered_customer_date, '') <> '' AND try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') IS NULL) AS BIGINT) AS rejected FROM raw_orders
UNION ALL SELECT 'stg_orders' AS tbl, 'order_estimated_delivery_date' AS column_name, CAST(count(*) FILTER (WHERE coalesce(order_estimated_delivery_date, '') <> '' AND try_strptime(order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S') IS NULL) AS BIGINT) AS rejected FROM raw_orders
UNION ALL SELECT 'stg_order_items' AS tbl, 'order_item_id' AS column_name, CAST(count(*) FILTER (WHERE coalesce(order_item_id, '') <> '' AND (NOT regexp_full_match(order_item_id, '[+-]?[0-9]+') OR TRY_CAST(order_item_id AS INTEGER) IS NULL)) AS BIGINT) AS rejected FROM raw_order_items
UNION ALL SELECT 'stg_order_items' AS tbl, 'shipping_limit_date' AS column_name, CAST(count(*) FILTER (WHERE coalesce(shipping_limit_date, '') <> '' AND try_strptime(shipping_limit_date, '%Y-%m-%d %H:%M:%S') IS NULL) AS BIGINT) AS rejected FROM raw_order_items
UNION ALL SELECT 'stg_order_items' AS tbl, 'price' AS column_name, CAST(count(*) FILTER (WHERE coalesce(price, '') <> '' AND (NOT regexp_full_match(price, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') OR TRY_CAST(price AS DECIMAL(10,2)) IS NULL)) AS BIGINT) AS rejected FROM raw_order_items
UNION ALL SELECT 'stg_order_items' AS tbl, 'freight_value' AS column_name, CAST(count(*) FILTER (WHERE coalesce(freight_value, '') <> '' AND (NOT regexp_full_match(freight_value, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') OR TRY_CAST(freight_value AS DECIMAL(10,2)) IS NULL)) AS BIGINT) AS rejected FROM raw_order_items
UNION ALL SELECT 'stg_order_payments' AS tbl, 'payment_sequential' AS column_name, CAST(count(*) FILTER (WHERE coalesce(payment_sequential, '') <> '' AND (NOT regexp_full_match(payment_sequential, '[+-]?[0-9]+') OR TRY_CAST(payment_sequential AS INTEGER) IS NULL)) AS BIGINT) AS rejected FROM raw_order_payments
UNION ALL SELECT 'stg_order_payments' AS tbl, 'payment_installments' AS column_name, CAST(count(*) FILTER (WHERE coalesce(payment_installments, '') <> '' AND (NOT regexp_full_match(payment_installments, '[+-]?[0-9]+') OR TRY_CAST(payment_installments AS INTEGER) IS NULL)) AS BIGINT) AS rejected FROM raw_order_payments
UNION ALL SELECT 'stg_order_payments' AS tbl, 'payment_value' AS column_name, CAST(count(*) FILTER (WHERE coalesce(payment_value, '') <> '' AND (NOT regexp_full_match(payment_value, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') OR TRY_CAST(payment_value AS DECIMAL(10,2)) IS NULL)) AS BIGINT) AS rejected FROM raw_order_payments
UNION ALL SELECT 'stg_order_reviews' AS tbl, 'review_score' AS column_name, CAST(count(*) FILTER (WHERE coalesce(review_score, '') <> '' AND (NOT regexp_full_match(review_score, '[+-]?[0-9]+') OR TRY_CAST(review_score AS INTEGER) IS NULL)) AS BIGINT) AS rejected FROM raw_order_reviews
UNION ALL SELECT 'stg_order_reviews' AS tbl, 'review_creation_date' AS column_name, CAST(count(*) FILTER (WHERE coalesce(review_creation_date, '') <> '' AND try_strptime(review_creation_date, '%Y-%m-%d %H:%M:%S') IS NULL) AS BIGINT) AS rejected FROM raw_order_reviews
UNION ALL SELECT 'stg_order_reviews' AS tbl, 'review_answer_timestamp' AS column_name, CAST(count(*) FILTER (WHERE coalesce(review_answer_timestamp, '') <> '' AND try_strptime(review_answer_timestamp, '%Y-%m-%d %H:%M:%S') IS NULL) AS BIGINT) AS rejected FROM raw_order_reviews
UNION ALL SELECT 'stg_products' AS tbl, 'product_name_lenght' AS column_name, CAST(count(*) FILTER (WHERE coalesce(product_name_lenght, '') <> '' AND (NOT regexp_full_match(product_name_lenght, '[+-]?[0-9]+') OR TRY_CAST(product_name_lenght AS INTEGER) IS NULL)) AS BIGINT) AS rejected FROM raw_products
UNION ALL SELECT 'stg_products' AS tbl, 'product_description_lenght' AS column_name, CAST(count(*) FILTER (WHERE coalesce(product_description_lenght, '') <> '' AND (NOT regexp_full_match(product_description_lenght, '[+-]?[0-9]+') OR TRY_CAST(product_description_lenght AS INTEGER) IS NULL)) AS BIGINT) AS rejected FROM raw_products
UNION ALL SELECT 'stg_products' AS tbl, 'product_photos_qty' AS column_name, CAST(count(*) FILTER (WHERE coalesce(product_photos_qty, '') <> '' AND (NOT regexp_full_match(product_photos_qty, '[+-]?[0-9]+') OR TRY_CAST(product_photos_qty AS INTEGER) IS NULL)) AS BIGINT) AS rejected FROM raw_products
UNION ALL SELECT 'stg_products' AS tbl, 'product_weight_g' AS column_name, CAST(count(*) FILTER (WHERE coalesce(product_weight_g, '') <> '' AND (NOT regexp_full_match(product_weight_g, '[+-]?[0-9]+') OR TRY_CAST(product_weight_g AS INTEGER) IS NULL)) AS BIGINT) AS rejected FROM raw_products
UNION ALL SELECT 'stg_products' AS tbl, 'product_length_cm' AS column_name, CAST(count(*) FILTER (WHERE coalesce(product_length_cm, '') <> '' AND (NOT regexp_full_match(product_length_cm, '[+-]?[0-9]+') OR TRY_CAST(product_length_cm AS INTEGER) IS NULL)) AS BIGINT) AS rejected FROM raw_products
UNION ALL SELECT 'stg_products' AS tbl, 'product_height_cm' AS column_name, CAST(count(*) FILTER (WHERE coalesce(product_height_cm, '') <> '' AND (NOT regexp_full_match(product_height_cm, '[+-]?[0-9]+') OR TRY_CAST(product_height_cm AS INTEGER) IS NULL)) AS BIGINT) AS rejected FROM raw_products
UNION ALL SELECT 'stg_products' AS tbl, 'product_width_cm' AS column_name, CAST(count(*) FILTER (WHERE coalesce(product_width_cm, '') <> '' AND (NOT regexp_full_match(product_width_cm, '[+-]?[0-9]+') OR TRY_CAST(product_width_cm AS INTEGER) IS NULL)) AS BIGINT) AS rejected FROM raw_products
UNION ALL SELECT 'stg_geolocation' AS tbl, 'geolocation_lat' AS column_name, CAST(count(*) FILTER (WHERE coalesce(geolocation_lat, '') <> '' AND (NOT regexp_full_match(geolocation_lat, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') OR TRY_CAST(geolocation_lat AS DECIMAL(12,8)) IS NULL)) AS BIGINT) AS rejected FROM raw_geolocation
UNION ALL SELECT 'stg_geolocation' AS tbl, 'geolocation_lng' AS column_name, CAST(count(*) FILTER (WHERE coalesce(geolocation_lng, '') <> '' AND (NOT regexp_full_match(geolocation_lng, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') OR TRY_CAST(geolocation_lng AS DECIMAL(12,8)) IS NULL)) AS BIGINT) AS rejected FROM raw_geolocation
