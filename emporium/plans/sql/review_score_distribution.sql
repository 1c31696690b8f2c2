SELECT year(review_creation_date) AS year, month(review_creation_date) AS month, review_score,
       count(*) AS reviews, count(DISTINCT order_id) AS orders
FROM fact_reviews
GROUP BY 1, 2, 3
