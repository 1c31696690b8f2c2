SELECT payment_type, payment_lines, orders, total_value,
       CAST(CAST(CASE WHEN n_v > 0 THEN sign(s_v) * ((2 * abs(s_v) + n_v) // (2 * n_v)) END AS DECIMAL(38,0)) * 0.01
            AS DECIMAL(20,2)) AS avg_value,
       CAST(CAST(CASE WHEN n_i > 0 THEN sign(s_i) * ((2 * abs(s_i) + n_i) // (2 * n_i)) END AS DECIMAL(38,0)) * 0.01
            AS DECIMAL(20,2)) AS avg_installments
FROM (SELECT payment_type, count(*) AS payment_lines, count(DISTINCT order_id) AS orders,
             CAST(sum(payment_value) AS DECIMAL(20,2)) AS total_value,
             CAST(sum(payment_value) * 100 AS HUGEINT) AS s_v, count(payment_value) AS n_v,
             CAST(sum(payment_installments) AS HUGEINT) * 100 AS s_i, count(payment_installments) AS n_i
      FROM fact_payments GROUP BY payment_type)
ORDER BY total_value DESC, payment_type
