SELECT customer_id, city, country_id, country_name
FROM (SELECT customer_id, min(address_id) AS address_id FROM latest_links WHERE status_id = 1 GROUP BY 1)
JOIN latest_addresses USING (address_id)
JOIN latest_countries USING (country_id)
