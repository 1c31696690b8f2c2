SELECT * FROM vw_delivery_performance ORDER BY year, month, state
