SELECT country_id, country_name,
       row_number() OVER (PARTITION BY country_id ORDER BY sum(revenue) DESC, language_id)::INT AS revenue_rank,
       language_id, language_name, sum(quantity)::BIGINT AS quantity, sum(revenue)::DECIMAL(26, 2) AS revenue
FROM sales s
JOIN first_books USING (book_id)
JOIN first_languages USING (language_id)
LEFT JOIN homes USING (customer_id)
WHERE s.revenue IS NOT NULL
GROUP BY country_id, country_name, language_id, language_name
QUALIFY revenue_rank <= 3
