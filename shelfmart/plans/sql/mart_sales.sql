-- The sales of a refreshed mart, each with its run and the customer version that it loaded with.
SELECT line_id, s.book_id, order_date, quantity, revenue, run_date AS loaded_on, c.country_id, c.city
FROM sales s
JOIN mart_watermarks ON visible_on <= run_date AND order_date > watermark
JOIN first_books b ON b.book_id = s.book_id AND b.extract_date <= run_date
JOIN first_methods m ON m.method_id = s.shipping_method_id AND m.extract_date <= run_date
JOIN customer_versions c ON c.customer_id = s.customer_id AND c.start_date <= run_date
WHERE order_year <= 2030 AND coalesce(c.end_date > run_date, true)
QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY run_date, address_id) = 1
