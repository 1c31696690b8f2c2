SELECT seller_id, seller_state, delivered_orders, late_orders,
       CAST(CAST((2 * late_orders * 1000 + delivered_orders) // (2 * delivered_orders) AS DECIMAL(38,0)) * 0.1
            AS DECIMAL(22,1)) AS late_pct,
       CAST(CAST(CASE WHEN n > 0 THEN sign(s) * ((2 * abs(s) + n) // (2 * n)) END AS DECIMAL(38,0)) * 0.1
            AS DECIMAL(22,1)) AS avg_delivery_days
FROM (SELECT s.seller_id, s.seller_state, count(*) AS delivered_orders, CAST(sum(o.is_late_delivery) AS BIGINT) AS late_orders,
             CAST(sum(o.actual_delivery_days) AS HUGEINT) * 10 AS s, count(o.actual_delivery_days) AS n
      FROM (SELECT DISTINCT seller_key, order_id FROM fact_order_items WHERE seller_key IS NOT NULL) p
      JOIN dim_sellers s ON p.seller_key = s.seller_key
      JOIN fact_orders o ON p.order_id = o.order_id
      WHERE o.order_status = 'delivered'
      GROUP BY s.seller_key, s.seller_id, s.seller_state)
ORDER BY seller_id
