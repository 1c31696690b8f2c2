SELECT o.order_id, date_diff('second', o.order_estimated_delivery_date, o.order_delivered_customer_date) / 3600.0 AS hours_late,
       date_diff('second', o.order_purchase_timestamp, o.order_approved_at) / 3600.0 AS approval_hours,
       date_diff('second', o.order_approved_at, o.order_delivered_carrier_date) / 3600.0 AS handover_hours,
       date_diff('second', o.order_delivered_carrier_date, o.order_delivered_customer_date) / 3600.0 AS transit_hours,
       (SELECT count(*) FROM stg_order_items i WHERE i.order_id = o.order_id) AS items,
       CASE WHEN o.order_delivered_carrier_date IS NOT NULL THEN
            (SELECT count(*) FROM stg_order_items i WHERE i.order_id = o.order_id AND i.shipping_limit_date < o.order_delivered_carrier_date) END AS items_past_limit
FROM cln_orders o
JOIN fact_orders f ON f.order_id = o.order_id
WHERE f.order_status = 'delivered' AND f.is_late_delivery = 1
