SELECT * FROM vw_product_category_performance ORDER BY total_revenue DESC, category
