SELECT d.full_date AS day, c.customer_state AS state, count(*) AS open_orders,
       count(*) FILTER (WHERE NOT coalesce(CAST(order_delivered_carrier_date AS DATE) <= d.full_date, false)
                          AND NOT coalesce(CAST(order_approved_at AS DATE) <= d.full_date, false)) AS awaiting_approval,
       count(*) FILTER (WHERE NOT coalesce(CAST(order_delivered_carrier_date AS DATE) <= d.full_date, false)
                          AND CAST(order_approved_at AS DATE) <= d.full_date) AS awaiting_handover,
       count(*) FILTER (WHERE CAST(order_delivered_carrier_date AS DATE) <= d.full_date) AS in_transit,
       count(*) FILTER (WHERE CAST(order_estimated_delivery_date AS DATE) <= d.full_date) AS overdue
FROM cln_orders o
JOIN dim_customers c ON c.customer_id = o.customer_id
JOIN dim_date d ON CAST(o.order_purchase_timestamp AS DATE) <= d.full_date
     AND (o.order_delivered_customer_date IS NULL OR CAST(o.order_delivered_customer_date AS DATE) > d.full_date)
WHERE o.order_status NOT IN ('canceled', 'unavailable') AND NOT (o.order_status = 'delivered' AND o.order_delivered_customer_date IS NULL)
GROUP BY d.full_date, c.customer_state
