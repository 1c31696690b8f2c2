SELECT * FROM (
    SELECT geolocation_zip_code_prefix AS zip_code_prefix, count(*) AS points,
           count(DISTINCT geolocation_state) AS states,
           count(DISTINCT strip_accents(lower(geolocation_city))) AS cities,
           count(DISTINCT geolocation_city) AS city_spellings
    FROM stg_geolocation GROUP BY 1)
WHERE states > 1 OR cities > 1
