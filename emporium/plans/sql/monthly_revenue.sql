SELECT * FROM vw_monthly_revenue ORDER BY year, month
