-- A stay is a run of deliveries with the same place. It gets a version at its first delivery and,
-- if that one was inactive, another at its first active one.
WITH moves AS (
    SELECT *, coalesce(status_id = 1, false) AS is_active,
           place IS DISTINCT FROM lag(place) OVER pair AS has_moved
    FROM customer_feed
    WINDOW pair AS (PARTITION BY customer_id, address_id ORDER BY extract_date)
), stays AS (
    SELECT *, sum(has_moved::INT) OVER (PARTITION BY customer_id, address_id ORDER BY extract_date) AS stay,
           first({'first': first_name, 'last': last_name, 'email': email})
               OVER (PARTITION BY customer_id, address_id ORDER BY extract_date DESC) AS person
    FROM moves
), starts AS (
    SELECT *
    FROM stays
    QUALIFY has_moved
         OR extract_date = min(extract_date) FILTER (is_active) OVER (PARTITION BY customer_id, address_id, stay)
)
SELECT customer_id, address_id, person.first AS first_name, person.last AS last_name,
       person.email AS email, street_number, street_name, city, country_id, status_id,
       extract_date AS start_date,
       if(is_active, lead(extract_date) OVER pair, extract_date)::TIMESTAMP AS end_date
FROM starts
WINDOW pair AS (PARTITION BY customer_id, address_id ORDER BY extract_date)
