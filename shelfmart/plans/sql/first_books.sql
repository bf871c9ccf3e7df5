SELECT *
FROM book
QUALIFY row_number() OVER (PARTITION BY book_id ORDER BY extract_date) = 1
