SELECT p.product_category_name, count(DISTINCT p.product_id) AS products,
       CAST(coalesce(sum(n.items), 0) AS BIGINT) AS items
FROM dim_products p
LEFT JOIN (SELECT product_key, count(*) AS items FROM fact_order_items GROUP BY product_key) n
       ON p.product_key = n.product_key
WHERE p.product_category_name IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM category_lookup l WHERE l.category_ci = strip_accents(lower(p.product_category_name)))
GROUP BY p.product_category_name
