SELECT * FROM cln_orders
