SELECT * FROM cln_translation
