SELECT *
FROM address
QUALIFY row_number() OVER (PARTITION BY address_id ORDER BY extract_date DESC) = 1
