SELECT order_id, customer_id, trim(lower(order_status), ' ') AS order_status, order_purchase_timestamp,
       order_approved_at, order_delivered_carrier_date, order_delivered_customer_date,
       order_estimated_delivery_date, changes
FROM (SELECT *, count(*) OVER (PARTITION BY order_id) AS changes FROM t_orders)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _rn DESC) = 1
