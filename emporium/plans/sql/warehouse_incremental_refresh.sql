SELECT o.order_id, c.customer_unique_id, o.order_status, o.total_items, o.total_amount, o.total_freight, o.total_payment,
       o.actual_delivery_days, o.estimated_delivery_days, o.is_late_delivery
FROM fact_orders o
LEFT JOIN dim_customers c ON c.customer_key = o.customer_key
