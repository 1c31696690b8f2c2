SELECT state, year, month, total_orders, late_deliveries, late_pct
FROM vw_delivery_performance
WHERE late_pct > 10.0
ORDER BY late_pct DESC, year, month, state
