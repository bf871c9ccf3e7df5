SELECT grouping(order_year, method_id, country_id)::INT AS totalled, order_year, method_id, country_id,
       count(*) AS line_count, sum(quantity)::BIGINT AS quantity, sum(revenue)::DECIMAL(26, 2) AS revenue
FROM sales
LEFT JOIN homes USING (customer_id)
LEFT JOIN first_methods ON method_id = shipping_method_id
GROUP BY CUBE (order_year, method_id, country_id)
HAVING count(*) > 0
