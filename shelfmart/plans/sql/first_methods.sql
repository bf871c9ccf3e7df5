SELECT *
FROM shipping_method
QUALIFY row_number() OVER (PARTITION BY method_id ORDER BY extract_date) = 1
