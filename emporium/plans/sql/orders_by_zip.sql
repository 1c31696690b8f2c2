SELECT z.zip_code_prefix, z.orders, z.payments, g.avg_latitude, g.avg_longitude
FROM (SELECT c.customer_zip_code_prefix AS zip_code_prefix, count(DISTINCT o.order_id) AS orders,
             CAST(sum(o.total_payment) AS DECIMAL(22,2)) AS payments
      FROM live_orders o JOIN dim_customers c ON o.customer_key = c.customer_key
      GROUP BY 1) z
LEFT JOIN dim_geography g ON z.zip_code_prefix = g.zip_code_prefix
