SELECT * FROM cln_products
