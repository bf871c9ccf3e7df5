SELECT ['customer', 'city', 'country', 'all'][bit_count(grouping(country_id, city, customer_id)) + 1] AS level_name,
       country_id, city, customer_id, count(DISTINCT order_id) AS order_count, count(*) AS line_count,
       sum(quantity)::BIGINT AS quantity, sum(revenue)::DECIMAL(26, 2) AS revenue
FROM sales LEFT JOIN homes USING (customer_id)
GROUP BY ROLLUP (country_id, city, customer_id)
HAVING count(*) > 0
