WITH feed AS (
    SELECT * FROM customer_feed WHERE status_id = 1
    QUALIFY address_id = min(address_id) OVER (PARTITION BY customer_id, extract_date)
), starts AS (
    SELECT * FROM feed
    QUALIFY place IS DISTINCT FROM lag(place) OVER (PARTITION BY customer_id ORDER BY extract_date)
), versions AS (
    SELECT *, lead(extract_date) OVER (PARTITION BY customer_id ORDER BY extract_date) AS end_date
    FROM starts
)
SELECT row_number() OVER (ORDER BY v.extract_date, v.customer_id) AS customer_sk, v.customer_id,
       v.address_id, f.first_name, f.last_name, f.email, v.street_number, v.street_name, v.city,
       v.country_id, if(end_date IS NULL, 1, 2) AS status_id, v.extract_date AS start_date, end_date
FROM versions v
ASOF JOIN feed f
  ON f.customer_id = v.customer_id AND coalesce(end_date, DATE '9999-12-31') > f.extract_date
