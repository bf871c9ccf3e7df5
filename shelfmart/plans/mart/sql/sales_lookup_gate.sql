SELECT line_id, 'order' AS lookup_name, order_id::VARCHAR AS missing_value
FROM order_line ANTI JOIN cust_order USING (order_id)
UNION ALL
SELECT line_id, 'book', book_id::VARCHAR FROM order_line ANTI JOIN book USING (book_id)
UNION ALL
SELECT line_id, 'shipping', shipping_method_id::VARCHAR
FROM sales ANTI JOIN shipping_method ON method_id = shipping_method_id
UNION ALL
SELECT line_id, 'date', order_date::VARCHAR
FROM sales WHERE order_year IS NULL OR order_year NOT BETWEEN 2000 AND 2030
UNION ALL
SELECT line_id, 'customer', customer_id::VARCHAR
FROM sales ANTI JOIN (SELECT customer_id FROM located_links WHERE status_id = 1) USING (customer_id)
