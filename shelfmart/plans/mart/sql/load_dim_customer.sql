SELECT row_number() OVER (ORDER BY start_date, customer_id, address_id) AS customer_sk, *
FROM customer_versions
