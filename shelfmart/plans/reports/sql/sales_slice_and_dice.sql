SELECT order_month, method_name, publisher_name, count(*) AS line_count,
       sum(quantity)::BIGINT AS quantity, sum(revenue)::DECIMAL(26, 2) AS revenue
FROM sales
JOIN first_books USING (book_id)
JOIN first_methods ON method_id = shipping_method_id
WHERE order_year = 2025 AND quarter(order_date) IN (3, 4)
  AND method_name IN ('Regular Post', 'Next Morning') AND publisher_name LIKE '% Press'
GROUP BY ALL
