SELECT customer_id, address_id, status_id, country_id
FROM latest_links
JOIN latest_addresses USING (address_id)
WHERE customer_id IN (SELECT customer_id FROM shop_customer)
  AND country_id IN (SELECT country_id FROM country)
