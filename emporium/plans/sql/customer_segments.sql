SELECT * FROM vw_customer_segments
