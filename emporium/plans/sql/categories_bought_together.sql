, lines AS (
  SELECT i.order_id, coalesce(p.product_category_english, 'unknown') AS category
  FROM fact_order_items i
  JOIN dim_products p ON i.product_key = p.product_key
  JOIN live_orders o ON i.order_id = o.order_id),
baskets AS (
  SELECT DISTINCT order_id, min(category) OVER (PARTITION BY strip_accents(lower(category))) AS category
  FROM lines)
SELECT a.category AS category_a, b.category AS category_b, count(*) AS orders_both, any_value(na.n) AS orders_a, any_value(nb.n) AS orders_b,
       CAST(count(*) AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM baskets) / (CAST(any_value(na.n) AS DOUBLE) * any_value(nb.n)) AS lift
FROM baskets a
JOIN baskets b ON a.order_id = b.order_id AND a.category < b.category
JOIN (SELECT category, count(*) AS n FROM baskets GROUP BY category) na ON na.category = a.category
JOIN (SELECT category, count(*) AS n FROM baskets GROUP BY category) nb ON nb.category = b.category
GROUP BY a.category, b.category
