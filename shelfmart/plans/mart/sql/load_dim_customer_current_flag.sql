WITH starts AS (
    SELECT * REPLACE (first(first_name) OVER newest AS first_name, first(last_name) OVER newest AS last_name,
                      first(email) OVER newest AS email)
    FROM customer_feed
    WINDOW newest AS (PARTITION BY customer_id, address_id ORDER BY extract_date DESC)
    QUALIFY place IS DISTINCT FROM lead(place) OVER newest
)
SELECT row_number() OVER (ORDER BY extract_date, customer_id, address_id) AS customer_sk,
       customer_id, address_id, first_name, last_name, email, street_number, street_name, city,
       country_id, status_id, extract_date AS start_date,
       (lead(extract_date) OVER pair)::TIMESTAMP AS end_date, (end_date IS NULL)::INT AS is_current
FROM starts
WINDOW pair AS (PARTITION BY customer_id, address_id ORDER BY extract_date)
