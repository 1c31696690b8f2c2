-- Reference definitions of the staging tables, cleaned staging, dimensions and
-- facts, in DuckDB SQL over the raw exports (views raw_customers, raw_orders, ...).
-- Each query's reference SQL appends its final SELECT to this WITH list.
-- Rows keep file order through row_number() OVER () on the plain scan.
WITH
r_customers AS (SELECT *, row_number() OVER () AS _rn FROM raw_customers),
r_orders AS (SELECT *, row_number() OVER () AS _rn FROM raw_orders),
r_items AS (SELECT *, row_number() OVER () AS _rn FROM raw_order_items),
r_payments AS (SELECT *, row_number() OVER () AS _rn FROM raw_order_payments),
r_reviews AS (SELECT *, row_number() OVER () AS _rn FROM raw_order_reviews),
r_products AS (SELECT *, row_number() OVER () AS _rn FROM raw_products),
r_sellers AS (SELECT *, row_number() OVER () AS _rn FROM raw_sellers),
r_translation AS (SELECT *, row_number() OVER () AS _rn FROM raw_category_translation),
t_orders AS (
    SELECT coalesce(order_id, '') AS order_id, coalesce(customer_id, '') AS customer_id,
           coalesce(order_status, '') AS order_status,
           try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') AS order_purchase_timestamp,
           try_strptime(order_approved_at, '%Y-%m-%d %H:%M:%S') AS order_approved_at,
           try_strptime(order_delivered_carrier_date, '%Y-%m-%d %H:%M:%S') AS order_delivered_carrier_date,
           try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') AS order_delivered_customer_date,
           try_strptime(order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S') AS order_estimated_delivery_date,
           _rn
    FROM r_orders),
stg_customers AS (
    SELECT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state
    FROM (SELECT coalesce(customer_id, '') AS customer_id, coalesce(customer_unique_id, '') AS customer_unique_id,
                 coalesce(customer_zip_code_prefix, '') AS customer_zip_code_prefix,
                 coalesce(customer_city, '') AS customer_city, coalesce(customer_state, '') AS customer_state, _rn
          FROM r_customers)
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY _rn) = 1),
stg_orders AS (
    SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
           order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date
    FROM t_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _rn) = 1),
stg_order_items AS (
    SELECT order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value
    FROM (SELECT coalesce(order_id, '') AS order_id,
                 CASE WHEN coalesce(order_item_id, '') = '' THEN 0
                      WHEN regexp_full_match(order_item_id, '[+-]?[0-9]+') THEN TRY_CAST(order_item_id AS INTEGER) END
                     AS order_item_id,
                 coalesce(product_id, '') AS product_id, coalesce(seller_id, '') AS seller_id,
                 try_strptime(shipping_limit_date, '%Y-%m-%d %H:%M:%S') AS shipping_limit_date,
                 CASE WHEN coalesce(price, '') = '' THEN 0::DECIMAL(10,2)
                      WHEN regexp_full_match(price, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(price AS DECIMAL(10,2)) END
                     AS price,
                 CASE WHEN coalesce(freight_value, '') = '' THEN 0::DECIMAL(10,2)
                      WHEN regexp_full_match(freight_value, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(freight_value AS DECIMAL(10,2)) END
                     AS freight_value,
                 _rn
          FROM r_items)
    QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY _rn) = 1),
stg_order_payments AS (
    SELECT order_id, payment_sequential, payment_type, payment_installments, payment_value
    FROM (SELECT coalesce(order_id, '') AS order_id,
                 CASE WHEN coalesce(payment_sequential, '') = '' THEN 0
                      WHEN regexp_full_match(payment_sequential, '[+-]?[0-9]+') THEN TRY_CAST(payment_sequential AS INTEGER) END
                     AS payment_sequential,
                 coalesce(payment_type, '') AS payment_type,
                 CASE WHEN coalesce(payment_installments, '') = '' THEN 0
                      WHEN regexp_full_match(payment_installments, '[+-]?[0-9]+') THEN TRY_CAST(payment_installments AS INTEGER) END
                     AS payment_installments,
                 CASE WHEN coalesce(payment_value, '') = '' THEN 0::DECIMAL(10,2)
                      WHEN regexp_full_match(payment_value, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(payment_value AS DECIMAL(10,2)) END
                     AS payment_value,
                 _rn
          FROM r_payments)
    QUALIFY row_number() OVER (PARTITION BY order_id, payment_sequential ORDER BY _rn) = 1),
stg_order_reviews AS (
    SELECT review_id, order_id, review_score, review_comment_title, review_comment_message,
           review_creation_date, review_answer_timestamp
    FROM (SELECT review_id, order_id,
                 CASE WHEN coalesce(review_score, '') = '' THEN 0
                      WHEN regexp_full_match(review_score, '[+-]?[0-9]+') THEN TRY_CAST(review_score AS INTEGER) END
                     AS review_score,
                 nullif(review_comment_title, '') AS review_comment_title,
                 nullif(review_comment_message, '') AS review_comment_message,
                 try_strptime(review_creation_date, '%Y-%m-%d %H:%M:%S') AS review_creation_date,
                 try_strptime(review_answer_timestamp, '%Y-%m-%d %H:%M:%S') AS review_answer_timestamp,
                 _rn
          FROM r_reviews)
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY _rn) = 1),
stg_products AS (
    SELECT product_id, product_category_name, product_name_lenght, product_description_lenght,
           product_photos_qty, product_weight_g, product_length_cm, product_height_cm, product_width_cm
    FROM (SELECT product_id, nullif(product_category_name, '') AS product_category_name,
                 CASE WHEN regexp_full_match(product_name_lenght, '[+-]?[0-9]+') THEN TRY_CAST(product_name_lenght AS INTEGER) END AS product_name_lenght,
                 CASE WHEN regexp_full_match(product_description_lenght, '[+-]?[0-9]+') THEN TRY_CAST(product_description_lenght AS INTEGER) END AS product_description_lenght,
                 CASE WHEN regexp_full_match(product_photos_qty, '[+-]?[0-9]+') THEN TRY_CAST(product_photos_qty AS INTEGER) END AS product_photos_qty,
                 CASE WHEN regexp_full_match(product_weight_g, '[+-]?[0-9]+') THEN TRY_CAST(product_weight_g AS INTEGER) END AS product_weight_g,
                 CASE WHEN regexp_full_match(product_length_cm, '[+-]?[0-9]+') THEN TRY_CAST(product_length_cm AS INTEGER) END AS product_length_cm,
                 CASE WHEN regexp_full_match(product_height_cm, '[+-]?[0-9]+') THEN TRY_CAST(product_height_cm AS INTEGER) END AS product_height_cm,
                 CASE WHEN regexp_full_match(product_width_cm, '[+-]?[0-9]+') THEN TRY_CAST(product_width_cm AS INTEGER) END AS product_width_cm,
                 _rn
          FROM r_products)
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY _rn) = 1),
stg_sellers AS (
    SELECT seller_id, seller_zip_code_prefix, seller_city, seller_state
    FROM (SELECT coalesce(seller_id, '') AS seller_id, coalesce(seller_zip_code_prefix, '') AS seller_zip_code_prefix,
                 coalesce(seller_city, '') AS seller_city, coalesce(seller_state, '') AS seller_state, _rn
          FROM r_sellers)
    QUALIFY row_number() OVER (PARTITION BY seller_id ORDER BY _rn) = 1),
stg_geolocation AS (
    SELECT coalesce(geolocation_zip_code_prefix, '') AS geolocation_zip_code_prefix,
           CASE WHEN coalesce(geolocation_lat, '') = '' THEN 0::DECIMAL(12,8)
                WHEN regexp_full_match(geolocation_lat, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(geolocation_lat AS DECIMAL(12,8)) END
               AS geolocation_lat,
           CASE WHEN coalesce(geolocation_lng, '') = '' THEN 0::DECIMAL(12,8)
                WHEN regexp_full_match(geolocation_lng, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(geolocation_lng AS DECIMAL(12,8)) END
               AS geolocation_lng,
           coalesce(geolocation_city, '') AS geolocation_city, coalesce(geolocation_state, '') AS geolocation_state
    FROM raw_geolocation),
stg_category_translation AS (
    SELECT product_category_name, coalesce(product_category_name_english, '') AS product_category_name_english
    FROM r_translation
    QUALIFY row_number() OVER (PARTITION BY product_category_name ORDER BY _rn) = 1),
cln_customers AS (
    SELECT customer_id, customer_unique_id, trim(customer_zip_code_prefix, ' ') AS customer_zip_code_prefix,
           nullif(trim(customer_city, ' '), '') AS customer_city, trim(upper(customer_state), ' ') AS customer_state
    FROM stg_customers),
cln_orders AS (
    SELECT order_id, customer_id, trim(lower(order_status), ' ') AS order_status, order_purchase_timestamp,
           order_approved_at, order_delivered_carrier_date, order_delivered_customer_date,
           order_estimated_delivery_date
    FROM stg_orders),
cln_products AS (
    SELECT * REPLACE (nullif(trim(lower(product_category_name), ' '), '') AS product_category_name)
    FROM stg_products),
cln_sellers AS (
    SELECT seller_id, seller_zip_code_prefix, trim(seller_city, ' ') AS seller_city,
           trim(upper(seller_state), ' ') AS seller_state
    FROM stg_sellers),
cln_reviews AS (
    SELECT * REPLACE (nullif(review_comment_title, '') AS review_comment_title,
                      nullif(review_comment_message, '') AS review_comment_message)
    FROM stg_order_reviews),
cln_translation AS (
    SELECT trim(lower(product_category_name), ' ') AS product_category_name,
           trim(lower(product_category_name_english), ' ') AS product_category_name_english
    FROM stg_category_translation),
dim_customers AS (
    SELECT row_number() OVER (ORDER BY customer_id) AS customer_key, customer_id, customer_unique_id,
           customer_city, customer_state, customer_zip_code_prefix
    FROM cln_customers),
category_lookup AS (
    SELECT strip_accents(lower(product_category_name)) AS category_ci, min(product_category_name_english) AS english
    FROM cln_translation GROUP BY 1),
dim_products AS (
    SELECT row_number() OVER (ORDER BY p.product_id) AS product_key, p.product_id, p.product_category_name,
           CASE WHEN l.category_ci IS NOT NULL THEN l.english ELSE p.product_category_name END
               AS product_category_english,
           p.product_name_lenght AS product_name_length, p.product_description_lenght AS product_description_length,
           p.product_photos_qty, p.product_weight_g, p.product_length_cm, p.product_height_cm, p.product_width_cm
    FROM cln_products p
    LEFT JOIN category_lookup l ON strip_accents(lower(p.product_category_name)) = l.category_ci),
dim_sellers AS (
    SELECT row_number() OVER (ORDER BY seller_id) AS seller_key, seller_id, seller_city, seller_state,
           seller_zip_code_prefix
    FROM cln_sellers),
dim_date AS (
    SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_key, CAST(d AS DATE) AS full_date,
           year(d) AS year, quarter(d) AS quarter, month(d) AS month, monthname(d) AS month_name, day(d) AS day,
           dayofweek(d) + 1 AS day_of_week, dayname(d) AS day_name, weekofyear(d) AS week_of_year
    FROM range(DATE '2016-01-01', DATE '2018-12-31' + INTERVAL 1 DAY, INTERVAL 1 DAY) AS t(d)),
geo_spellings AS (
    SELECT geolocation_zip_code_prefix AS zip, 'city' AS what, strip_accents(lower(geolocation_city)) AS k,
           min(geolocation_city) AS spelling
    FROM stg_geolocation GROUP BY 1, 2, 3
    UNION ALL
    SELECT geolocation_zip_code_prefix, 'state', strip_accents(lower(geolocation_state)), min(geolocation_state)
    FROM stg_geolocation GROUP BY 1, 2, 3),
geo_names AS (
    SELECT zip, arg_max(spelling, k) FILTER (WHERE what = 'city') AS city,
           arg_max(spelling, k) FILTER (WHERE what = 'state') AS state
    FROM geo_spellings GROUP BY zip),
geo_sums AS (
    SELECT geolocation_zip_code_prefix AS zip,
           CAST(sum(geolocation_lat) * 100000000 AS HUGEINT) AS s_lat, count(geolocation_lat) AS n_lat,
           CAST(sum(geolocation_lng) * 100000000 AS HUGEINT) AS s_lng, count(geolocation_lng) AS n_lng
    FROM stg_geolocation GROUP BY 1),
dim_geography AS (
    SELECT row_number() OVER (ORDER BY s.zip) AS geo_key, s.zip AS zip_code_prefix, n.city, n.state,
           CAST(CAST(CASE WHEN n_lat > 0 THEN sign(s_lat) * ((2 * abs(s_lat) + n_lat) // (2 * n_lat)) END AS DECIMAL(38,0))
                * 0.00000001 AS DECIMAL(12,8)) AS avg_latitude,
           CAST(CAST(CASE WHEN n_lng > 0 THEN sign(s_lng) * ((2 * abs(s_lng) + n_lng) // (2 * n_lng)) END AS DECIMAL(38,0))
                * 0.00000001 AS DECIMAL(12,8)) AS avg_longitude
    FROM geo_sums s JOIN geo_names n ON s.zip = n.zip),
item_totals AS (
    SELECT order_id, count(*) AS total_items, sum(price) AS total_amount, sum(freight_value) AS total_freight
    FROM stg_order_items GROUP BY order_id),
payment_totals AS (
    SELECT order_id, sum(payment_value) AS total_payment FROM stg_order_payments GROUP BY order_id),
fact_orders AS (
    SELECT row_number() OVER (ORDER BY o.order_id) AS order_key, o.order_id, c.customer_key, o.order_status,
           CAST(strftime(o.order_purchase_timestamp, '%Y%m%d') AS INTEGER) AS purchase_date_key,
           CAST(strftime(o.order_approved_at, '%Y%m%d') AS INTEGER) AS approved_date_key,
           CAST(strftime(o.order_delivered_carrier_date, '%Y%m%d') AS INTEGER) AS delivered_carrier_date_key,
           CAST(strftime(o.order_delivered_customer_date, '%Y%m%d') AS INTEGER) AS delivered_customer_date_key,
           CAST(strftime(o.order_estimated_delivery_date, '%Y%m%d') AS INTEGER) AS estimated_delivery_date_key,
           CAST(coalesce(i.total_items, 0) AS INTEGER) AS total_items,
           CAST(coalesce(i.total_amount, 0) AS DECIMAL(12,2)) AS total_amount,
           CAST(coalesce(i.total_freight, 0) AS DECIMAL(12,2)) AS total_freight,
           CAST(coalesce(p.total_payment, 0) AS DECIMAL(12,2)) AS total_payment,
           CAST(date_diff('day', CAST(o.order_purchase_timestamp AS DATE), CAST(o.order_delivered_customer_date AS DATE)) AS INTEGER)
               AS actual_delivery_days,
           CAST(date_diff('day', CAST(o.order_purchase_timestamp AS DATE), CAST(o.order_estimated_delivery_date AS DATE)) AS INTEGER)
               AS estimated_delivery_days,
           CASE WHEN o.order_delivered_customer_date > o.order_estimated_delivery_date THEN 1 ELSE 0 END AS is_late_delivery
    FROM cln_orders o
    LEFT JOIN item_totals i ON o.order_id = i.order_id
    LEFT JOIN payment_totals p ON o.order_id = p.order_id
    LEFT JOIN dim_customers c ON o.customer_id = c.customer_id),
fact_order_items AS (
    SELECT row_number() OVER (ORDER BY i.order_id, i.order_item_id NULLS FIRST) AS item_key, i.order_id,
           i.order_item_id, p.product_key, s.seller_key, i.shipping_limit_date, i.price, i.freight_value
    FROM stg_order_items i
    LEFT JOIN dim_products p ON i.product_id = p.product_id
    LEFT JOIN dim_sellers s ON i.seller_id = s.seller_id),
fact_payments AS (
    SELECT row_number() OVER (ORDER BY order_id, payment_sequential NULLS FIRST) AS payment_key, order_id,
           payment_sequential, payment_type, payment_installments, payment_value
    FROM stg_order_payments),
fact_reviews AS (
    SELECT row_number() OVER (ORDER BY review_id) AS review_key, review_id, order_id, review_score,
           review_comment_title, review_comment_message, review_creation_date, review_answer_timestamp
    FROM cln_reviews),
review_weights AS (
    SELECT order_id, count(*) AS n_reviews, sum(review_score) AS score_sum, count(review_score) AS score_n
    FROM fact_reviews GROUP BY order_id),
live_orders AS (
    SELECT * FROM fact_orders WHERE order_status IS NOT NULL AND order_status NOT IN ('canceled', 'unavailable')),
vw_monthly_revenue AS (
    SELECT year, month, month_name, total_orders, gross_revenue, total_freight_revenue, total_payments,
           CAST(CAST(CASE WHEN n > 0 THEN sign(s) * ((2 * abs(s) + n) // (2 * n)) END AS DECIMAL(38,0)) * 0.01
                AS DECIMAL(22,2)) AS avg_order_value,
           total_items_sold
    FROM (SELECT d.year, d.month, d.month_name, count(DISTINCT o.order_id) AS total_orders,
                 CAST(sum(o.total_amount) AS DECIMAL(22,2)) AS gross_revenue,
                 CAST(sum(o.total_freight) AS DECIMAL(22,2)) AS total_freight_revenue,
                 CAST(sum(o.total_payment) AS DECIMAL(22,2)) AS total_payments,
                 CAST(sum(o.total_payment) * 100 AS HUGEINT) AS s, count(o.total_payment) AS n,
                 CAST(sum(o.total_items) AS BIGINT) AS total_items_sold
          FROM live_orders o JOIN dim_date d ON o.purchase_date_key = d.date_key
          GROUP BY d.year, d.month, d.month_name)),
vw_delivery_performance AS (
    SELECT state, year, month, total_orders,
           CAST(CAST(CASE WHEN n_a > 0 THEN sign(s_a) * ((2 * abs(s_a) + n_a) // (2 * n_a)) END AS DECIMAL(38,0)) * 0.1
                AS DECIMAL(22,1)) AS avg_delivery_days,
           CAST(CAST(CASE WHEN n_e > 0 THEN sign(s_e) * ((2 * abs(s_e) + n_e) // (2 * n_e)) END AS DECIMAL(38,0)) * 0.1
                AS DECIMAL(22,1)) AS avg_estimated_days,
           late_deliveries,
           CAST(CAST((2 * late_deliveries * 1000 + total_orders) // (2 * total_orders) AS DECIMAL(38,0)) * 0.1
                AS DECIMAL(22,1)) AS late_pct
    FROM (SELECT c.customer_state AS state, d.year, d.month, count(*) AS total_orders,
                 CAST(sum(o.actual_delivery_days) AS HUGEINT) * 10 AS s_a, count(o.actual_delivery_days) AS n_a,
                 CAST(sum(o.estimated_delivery_days) AS HUGEINT) * 10 AS s_e, count(o.estimated_delivery_days) AS n_e,
                 CAST(sum(o.is_late_delivery) AS BIGINT) AS late_deliveries
          FROM fact_orders o
          JOIN dim_customers c ON o.customer_key = c.customer_key
          JOIN dim_date d ON o.purchase_date_key = d.date_key
          WHERE o.order_status = 'delivered'
          GROUP BY 1, 2, 3)),
vw_seller_performance AS (
    SELECT seller_key, seller_id, seller_city, seller_state, total_orders, total_revenue,
           CAST(CAST(CASE WHEN n_p > 0 THEN sign(s_p) * ((2 * abs(s_p) + n_p) // (2 * n_p)) END AS DECIMAL(38,0)) * 0.01
                AS DECIMAL(20,2)) AS avg_item_price,
           total_freight, total_items_sold,
           CAST(CAST(CASE WHEN n_s > 0 THEN sign(s_s) * ((2 * abs(s_s) + n_s) // (2 * n_s)) END AS DECIMAL(38,0)) * 0.01
                AS DECIMAL(20,2)) AS avg_review_score
    FROM (SELECT s.seller_key, s.seller_id, s.seller_city, s.seller_state,
                 count(DISTINCT i.order_id) AS total_orders,
                 CAST(sum(i.price) AS DECIMAL(20,2)) AS total_revenue,
                 CAST(sum(i.price) * 100 AS HUGEINT) AS s_p, count(i.price) AS n_p,
                 CAST(sum(i.freight_value) AS DECIMAL(20,2)) AS total_freight,
                 count(i.item_key) AS total_items_sold,
                 CAST(sum(r.review_score) AS HUGEINT) * 100 AS s_s, count(r.review_score) AS n_s
          FROM fact_order_items i
          JOIN dim_sellers s ON i.seller_key = s.seller_key
          LEFT JOIN fact_reviews r ON i.order_id = r.order_id
          GROUP BY 1, 2, 3, 4)),
vw_product_category_performance AS (
    SELECT category, total_orders, total_items_sold, total_revenue,
           CAST(CAST(CASE WHEN n_p > 0 THEN sign(s_p) * ((2 * abs(s_p) + n_p) // (2 * n_p)) END AS DECIMAL(38,0)) * 0.01
                AS DECIMAL(20,2)) AS avg_price,
           CAST(CAST(CASE WHEN n_s > 0 THEN sign(s_s) * ((2 * abs(s_s) + n_s) // (2 * n_s)) END AS DECIMAL(38,0)) * 0.01
                AS DECIMAL(20,2)) AS avg_review_score
    FROM (SELECT min(coalesce(p.product_category_english, 'unknown')) AS category,
                 count(DISTINCT i.order_id) AS total_orders, count(i.item_key) AS total_items_sold,
                 CAST(sum(i.price) AS DECIMAL(20,2)) AS total_revenue,
                 CAST(sum(i.price) * 100 AS HUGEINT) AS s_p, count(i.price) AS n_p,
                 CAST(sum(r.review_score) AS HUGEINT) * 100 AS s_s, count(r.review_score) AS n_s
          FROM fact_order_items i
          JOIN dim_products p ON i.product_key = p.product_key
          LEFT JOIN fact_reviews r ON i.order_id = r.order_id
          GROUP BY strip_accents(lower(coalesce(p.product_category_english, 'unknown'))))),
vw_customer_segments AS (
    SELECT customer_unique_id, customer_city, customer_state, order_count, lifetime_value,
           CAST(CAST(sign(s) * ((2 * abs(s) + order_count) // (2 * order_count)) AS DECIMAL(38,0)) * 0.01
                AS DECIMAL(22,2)) AS avg_order_value,
           first_order_date, last_order_date,
           CAST(date_diff('day', first_order_date, last_order_date) AS INTEGER) AS customer_tenure_days,
           CASE WHEN order_count >= 3 THEN 'loyal' WHEN order_count = 2 THEN 'returning' ELSE 'one-time' END
               AS customer_segment
    FROM (SELECT c.customer_unique_id, min(c.customer_city) AS customer_city, c.customer_state,
                 count(DISTINCT o.order_id) AS order_count,
                 CAST(sum(o.total_payment) AS DECIMAL(22,2)) AS lifetime_value,
                 CAST(sum(o.total_payment) * 100 AS HUGEINT) AS s,
                 min(d.full_date) AS first_order_date, max(d.full_date) AS last_order_date
          FROM live_orders o
          JOIN dim_customers c ON o.customer_key = c.customer_key
          JOIN dim_date d ON o.purchase_date_key = d.date_key
          GROUP BY c.customer_unique_id, strip_accents(lower(c.customer_city)), c.customer_state))
