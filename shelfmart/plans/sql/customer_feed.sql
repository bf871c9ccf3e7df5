SELECT DISTINCT *, {'number': street_number, 'street': street_name, 'city': city} AS place
FROM customer_address l
JOIN shop_customer USING (customer_id, extract_date)
JOIN address a USING (address_id, extract_date)
WHERE EXISTS (FROM country c WHERE c.country_id = a.country_id AND c.extract_date <= l.extract_date)
