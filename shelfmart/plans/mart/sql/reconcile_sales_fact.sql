SELECT extract_date, outcome, count(*) AS line_count, sum(amount)::DECIMAL(26, 2) AS revenue,
       (sum(amount) FILTER (outcome = 'Loaded'))::DECIMAL(26, 2) AS loaded_revenue
FROM (
    SELECT l.extract_date, l.price * l.quantity AS amount,
           CASE
               WHEN (order_date > watermark) IS NOT TRUE THEN 'Never taken'
               WHEN (l.book_id IN (SELECT book_id FROM book)) IS NOT TRUE
                   THEN 'Lookup failed: book not found'
               WHEN (customer_id IN (SELECT customer_id FROM located_links WHERE status_id = 1))
                   IS NOT TRUE THEN 'Lookup failed: customer not found'
               WHEN (shipping_method_id IN (SELECT method_id FROM shipping_method)) IS NOT TRUE
                   THEN 'Lookup failed: shipping not found'
               WHEN order_year > 2030 THEN 'Lookup failed: date not found'
               ELSE 'Loaded'
           END AS outcome
    FROM order_line l
    LEFT JOIN sales USING (line_id)
    LEFT JOIN sales_runs ON run_date = visible_on
)
GROUP BY ALL
