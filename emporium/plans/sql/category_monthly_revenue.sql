SELECT min(coalesce(p.product_category_english, 'unknown')) AS category, d.year, d.month,
       count(DISTINCT i.order_id) AS orders, count(*) AS items,
       CAST(sum(i.price) AS DECIMAL(20,2)) AS revenue, CAST(sum(i.freight_value) AS DECIMAL(20,2)) AS freight
FROM fact_order_items i
JOIN dim_products p ON i.product_key = p.product_key
JOIN live_orders o ON i.order_id = o.order_id
JOIN dim_date d ON o.purchase_date_key = d.date_key
GROUP BY strip_accents(lower(coalesce(p.product_category_english, 'unknown'))), d.year, d.month
