SELECT if(grouping(order_year) = 0, 'author_year', 'author') AS level_name, author_name, order_year,
       count(*) AS line_count, sum(quantity)::BIGINT AS quantity, sum(revenue)::DECIMAL(26, 2) AS revenue
FROM sales JOIN (SELECT DISTINCT book_id, author_name FROM authorship) USING (book_id)
GROUP BY author_name, ROLLUP (order_year)
UNION ALL
SELECT if(grouping(order_year) = 0, 'year', 'all'), NULL, order_year,
       count(*), sum(quantity)::BIGINT, sum(revenue)::DECIMAL(26, 2)
FROM sales
GROUP BY ROLLUP (order_year)
HAVING count(*) > 0
