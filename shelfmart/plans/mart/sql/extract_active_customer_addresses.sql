SELECT DISTINCT extract_date, customer_id, address_id, first_name, last_name, email,
       street_number, street_name, city, country_id
FROM customer_address
JOIN shop_customer USING (customer_id, extract_date)
JOIN address USING (address_id, extract_date)
WHERE status_id = 1
