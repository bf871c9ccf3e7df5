SELECT order_month, count(DISTINCT book_id) AS book_count, count(*) AS line_count,
       sum(quantity)::BIGINT AS quantity, sum(revenue)::DECIMAL(26, 2) AS revenue
FROM sales
WHERE book_id IN (SELECT book_id FROM authorship WHERE ascii(author_name) BETWEEN ascii('A') AND ascii('F'))
GROUP BY ALL
