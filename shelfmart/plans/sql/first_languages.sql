SELECT *
FROM book_language
QUALIFY row_number() OVER (PARTITION BY language_id ORDER BY extract_date) = 1
