WITH books AS (
    SELECT book_id, row_number() OVER (ORDER BY min(extract_date), book_id) AS book_sk
    FROM book GROUP BY book_id
), authors AS (
    SELECT author_id, row_number() OVER (ORDER BY min(extract_date), author_id) AS author_sk
    FROM author GROUP BY author_id
)
SELECT book_sk, author_sk, book_id, author_id, loaded_on
FROM bridge_pairs JOIN books USING (book_id) JOIN authors USING (author_id)
