SELECT seller_id, seller_city, seller_state, total_orders, total_revenue, avg_review_score
FROM vw_seller_performance ORDER BY total_revenue DESC, seller_id LIMIT 5
