SELECT *
FROM country
QUALIFY row_number() OVER (PARTITION BY country_id ORDER BY extract_date DESC) = 1
