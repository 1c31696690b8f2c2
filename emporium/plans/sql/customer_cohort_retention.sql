, purchases AS (
  SELECT c.customer_unique_id AS person, d.year * 12 + d.month - 1 AS bought, o.total_payment AS payment
  FROM live_orders o
  JOIN dim_customers c ON o.customer_key = c.customer_key
  JOIN dim_date d ON o.purchase_date_key = d.date_key),
firsts AS (SELECT person, min(bought) AS first FROM purchases GROUP BY person)
SELECT first // 12 AS cohort_year, first % 12 + 1 AS cohort_month, bought - first AS months_since, size AS cohort_size, active AS active_persons,
       CAST(CAST((2000 * active + size) // (2 * size) AS DECIMAL(38,0)) * 0.1 AS DECIMAL(22,1)) AS retention_pct, payments
FROM (SELECT f.first, p.bought, count(DISTINCT p.person) AS active, CAST(sum(p.payment) AS DECIMAL(22,2)) AS payments, any_value(s.size) AS size
      FROM purchases p
      JOIN firsts f USING (person)
      JOIN (SELECT first, count(*) AS size FROM firsts GROUP BY first) s ON s.first = f.first
      GROUP BY f.first, p.bought)
