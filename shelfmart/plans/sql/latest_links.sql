SELECT *
FROM customer_address
QUALIFY row_number() OVER (PARTITION BY customer_id, address_id ORDER BY extract_date DESC) = 1
