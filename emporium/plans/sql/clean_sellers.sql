SELECT * FROM cln_sellers
