SELECT country_id, country_name,
       row_number() OVER (PARTITION BY country_id ORDER BY sum(revenue) DESC, author_id)::INT AS revenue_rank,
       author_id, author_name, sum(revenue)::DECIMAL(26, 2) AS revenue
FROM sales s JOIN authorship USING (book_id) LEFT JOIN homes USING (customer_id)
WHERE s.revenue IS NOT NULL
GROUP BY country_id, country_name, author_id, author_name
QUALIFY revenue_rank <= 5
