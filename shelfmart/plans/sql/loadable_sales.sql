-- Sales that pass every lookup if any version of their customer will do.
SELECT * EXCLUDE (price), price::DECIMAL(10, 2) AS price, shipping_method_id AS method_id,
       strftime(order_date, '%Y%m%d')::INT AS date_sk, revenue::DECIMAL(16, 2) AS total_revenue,
       customer_id IN (SELECT customer_id FROM located_links WHERE status_id = 1) AS is_active
FROM sales
WHERE order_year BETWEEN 2000 AND 2030
  AND book_id IN (SELECT book_id FROM book)
  AND shipping_method_id IN (SELECT method_id FROM shipping_method)
  AND customer_id IN (SELECT customer_id FROM located_links)
