SELECT * FROM cln_reviews
