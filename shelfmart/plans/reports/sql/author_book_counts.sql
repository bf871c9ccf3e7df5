SELECT 'author' AS level_name, author_id AS member_id, author_name AS member_name, count(*) AS pair_count
FROM authorship GROUP BY author_id, author_name
UNION ALL
SELECT 'book', book_id, title, count(*) FROM authorship JOIN latest_books USING (book_id) GROUP BY book_id, title
UNION ALL
SELECT 'all', NULL, NULL, count(*) FROM authorship
