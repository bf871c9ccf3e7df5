SELECT DISTINCT book_id, author_id, coalesce(author_name, 'Unknown') AS author_name
FROM book_author
JOIN latest_authors USING (author_id)
WHERE book_id IN (SELECT book_id FROM book)
