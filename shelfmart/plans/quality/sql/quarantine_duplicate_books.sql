WITH books AS (SELECT * REPLACE (trim(isbn13, ' ') AS isbn13) FROM latest_books),
kept AS (
    SELECT * FROM books WHERE isbn13 <> '' QUALIFY book_id = min(book_id) OVER (PARTITION BY isbn13)
)
SELECT b.book_id, b.isbn13, k.book_id AS kept_book_id,
       b.title IS DISTINCT FROM k.title OR b.num_pages IS DISTINCT FROM k.num_pages
           OR b.publication_date IS DISTINCT FROM k.publication_date AS is_inconsistent,
       (SELECT count(*) FROM order_line l WHERE l.book_id = b.book_id) AS affected_lines
FROM books b
JOIN kept k ON k.isbn13 = b.isbn13 AND k.book_id <> b.book_id
