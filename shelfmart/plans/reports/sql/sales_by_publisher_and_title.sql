SELECT *, revenue::DOUBLE / nullif(sum(revenue) OVER (PARTITION BY publisher_name), 0)::DOUBLE AS publisher_share
FROM (
    SELECT coalesce(publisher_name, 'Unknown') AS publisher_name, coalesce(title, 'Unknown') AS title,
           count(DISTINCT b.book_id) AS book_count, count(*) AS line_count,
           sum(quantity)::BIGINT AS quantity, sum(revenue)::DECIMAL(26, 2) AS revenue
    FROM sales s
    LEFT JOIN (SELECT book_id, title FROM latest_books) b ON b.book_id = s.book_id
    LEFT JOIN (SELECT book_id, publisher_name FROM first_books) p ON p.book_id = s.book_id
    GROUP BY 1, 2
)
