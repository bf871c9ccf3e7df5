SELECT row_number() OVER (ORDER BY first_seen, country_id) AS country_sk, country_id, country_name
FROM latest_countries
JOIN (SELECT country_id, min(extract_date) AS first_seen FROM country GROUP BY 1) USING (country_id)
