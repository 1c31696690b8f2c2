SELECT s.seller_id, s.seller_state, d.year, d.month, count(DISTINCT i.order_id) AS orders, count(*) AS items,
       CAST(sum(i.price) AS DECIMAL(20,2)) AS revenue, CAST(sum(i.freight_value) AS DECIMAL(20,2)) AS freight
FROM fact_order_items i
JOIN dim_sellers s ON i.seller_key = s.seller_key
JOIN live_orders o ON i.order_id = o.order_id
JOIN dim_date d ON o.purchase_date_key = d.date_key
GROUP BY s.seller_id, s.seller_state, d.year, d.month
