SELECT book_id, author_id, min(p.extract_date) AS loaded_on
FROM book_author p
WHERE EXISTS (FROM book b WHERE b.book_id = p.book_id AND b.extract_date <= p.extract_date)
  AND EXISTS (FROM author a WHERE a.author_id = p.author_id AND a.extract_date <= p.extract_date)
GROUP BY ALL
