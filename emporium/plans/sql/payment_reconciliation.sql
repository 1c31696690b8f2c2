SELECT order_id, order_status, total_amount, total_freight, total_payment,
       CAST(total_payment - (total_amount + total_freight) AS DECIMAL(14,2)) AS difference
FROM fact_orders
WHERE total_payment <> total_amount + total_freight
