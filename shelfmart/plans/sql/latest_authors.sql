SELECT *
FROM author
QUALIFY row_number() OVER (PARTITION BY author_id ORDER BY extract_date DESC) = 1
