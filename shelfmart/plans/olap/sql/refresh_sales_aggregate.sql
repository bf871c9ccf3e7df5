SELECT run_date, order_year, language_id, count(*) AS line_count, sum(quantity)::BIGINT AS quantity,
       sum(revenue)::DECIMAL(26, 2) AS revenue
FROM sales
JOIN sales_runs ON visible_on <= run_date
LEFT JOIN first_books USING (book_id)
GROUP BY ALL
