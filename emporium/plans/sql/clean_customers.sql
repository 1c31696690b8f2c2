SELECT * FROM cln_customers
