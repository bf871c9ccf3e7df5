SELECT row_number() OVER (ORDER BY extract_date, method_id) AS shipping_sk, * EXCLUDE (extract_date)
FROM first_methods
