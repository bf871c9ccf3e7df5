WITH compared AS (
    SELECT b.book_id, b.extract_date, p.book_id IS NULL AS is_new,
           nullif(concat_ws(',',
               if(b.title IS DISTINCT FROM p.title, 'title', NULL),
               if(b.isbn13 IS DISTINCT FROM p.isbn13, 'isbn13', NULL),
               if(b.num_pages IS DISTINCT FROM p.num_pages, 'num_pages', NULL),
               if(b.publication_date IS DISTINCT FROM p.publication_date, 'publication_date', NULL)
           ), '') AS changes
    FROM book b
    ASOF LEFT JOIN book p ON p.book_id = b.book_id AND b.extract_date > p.extract_date
)
SELECT book_id, extract_date,
       CASE WHEN is_new THEN 'insert' WHEN changes IS NOT NULL THEN 'update' ELSE 'unchanged' END AS route,
       if(is_new, NULL, changes) AS changed_columns
FROM compared
