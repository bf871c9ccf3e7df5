SELECT address_id, extract_date AS start_date,
       lead(extract_date) OVER (PARTITION BY address_id ORDER BY extract_date) AS end_date,
       street_number, street_name, city, country_id
FROM (
    SELECT * FROM address
    QUALIFY [street_number, street_name, city] IS DISTINCT FROM
        lag([street_number, street_name, city]) OVER (PARTITION BY address_id ORDER BY extract_date)
)
