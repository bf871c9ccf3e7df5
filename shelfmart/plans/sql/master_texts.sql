WITH masters AS (
    SELECT 'author' AS table_name, author_id AS row_id, extract_date, author_name FROM author
    UNION ALL BY NAME
    SELECT 'book' AS table_name, book_id AS row_id, extract_date, title, isbn13, publisher_name
    FROM book
    UNION ALL BY NAME
    SELECT 'shop_customer' AS table_name, customer_id AS row_id, extract_date, first_name, last_name, email
    FROM shop_customer
    UNION ALL BY NAME
    SELECT 'address' AS table_name, address_id AS row_id, extract_date, street_number, street_name, city
    FROM address
)
UNPIVOT masters ON COLUMNS(* EXCLUDE (table_name, row_id, extract_date)) INTO NAME column_name VALUE value
