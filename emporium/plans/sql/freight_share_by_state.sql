SELECT state, year, month, orders, item_value, freight,
       CAST(CASE WHEN s_v <> 0 THEN CAST(sign(s_f * s_v) * ((2 * abs(s_f) * 10000 + abs(s_v)) // (2 * abs(s_v))) AS DECIMAL(38,0)) * 0.01 END
            AS DECIMAL(22,2)) AS freight_share_pct
FROM (SELECT c.customer_state AS state, d.year, d.month, count(*) AS orders,
             CAST(sum(o.total_amount) AS DECIMAL(22,2)) AS item_value,
             CAST(sum(o.total_freight) AS DECIMAL(22,2)) AS freight,
             CAST(sum(o.total_amount) * 100 AS HUGEINT) AS s_v, CAST(sum(o.total_freight) * 100 AS HUGEINT) AS s_f
      FROM live_orders o
      JOIN dim_customers c ON o.customer_key = c.customer_key
      JOIN dim_date d ON o.purchase_date_key = d.date_key
      GROUP BY 1, 2, 3)
