SELECT * FROM vw_seller_performance ORDER BY total_revenue DESC, seller_id
