SELECT state, count(DISTINCT person) AS repeat_buyers, count(*) AS gaps,
       CAST(CAST(sign(s) * ((2 * abs(s) + n) // (2 * n)) AS DECIMAL(38,0)) * 0.1 AS DECIMAL(22,1)) AS avg_gap_days,
       max(max_gap) AS max_gap_days, sum(within_30) AS within_30_days
FROM (SELECT state, person, gap, CAST(sum(gap) OVER (PARTITION BY state) AS HUGEINT) * 10 AS s,
             count(*) OVER (PARTITION BY state) AS n, gap AS max_gap, CASE WHEN gap <= 30 THEN 1 ELSE 0 END AS within_30
      FROM (SELECT c.customer_state AS state, c.customer_unique_id AS person,
                   date_diff('day',
                             lag(CAST(strptime(CAST(o.purchase_date_key AS VARCHAR), '%Y%m%d') AS DATE))
                                 OVER (PARTITION BY c.customer_unique_id
                                       ORDER BY o.purchase_date_key, o.order_id),
                             CAST(strptime(CAST(o.purchase_date_key AS VARCHAR), '%Y%m%d') AS DATE)) AS gap
            FROM live_orders o
            JOIN dim_customers c ON o.customer_key = c.customer_key
            WHERE o.purchase_date_key IS NOT NULL)
      WHERE gap IS NOT NULL)
GROUP BY state, s, n
