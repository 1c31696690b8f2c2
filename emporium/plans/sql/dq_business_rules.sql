SELECT 'orders with negative total_amount' AS check_name, count(*) FILTER (WHERE total_amount < 0) AS violations FROM fact_orders
UNION ALL SELECT 'payments with negative value', count(*) FILTER (WHERE payment_value < 0) FROM fact_payments
UNION ALL SELECT 'reviews with score out of range (1-5)', count(*) FILTER (WHERE review_score < 1 OR review_score > 5) FROM fact_reviews
