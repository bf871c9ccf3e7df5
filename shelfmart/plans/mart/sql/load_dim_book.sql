SELECT row_number() OVER (ORDER BY f.extract_date, book_id) AS book_sk, book_id, l.title, l.isbn13,
       f.language_id, l.num_pages, l.publication_date, f.publisher_name
FROM latest_books l
JOIN first_books f USING (book_id)
