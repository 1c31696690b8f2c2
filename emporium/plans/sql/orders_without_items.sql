SELECT o.order_id, o.order_status, o.order_purchase_timestamp
FROM cln_orders o
WHERE NOT EXISTS (SELECT 1 FROM stg_order_items i WHERE i.order_id = o.order_id)
