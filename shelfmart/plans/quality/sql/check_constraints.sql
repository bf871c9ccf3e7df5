SELECT *
FROM (
    SELECT 'not_null', 'book', 'title', count(*) - count(title), count(*)
    FROM book
    UNION ALL
    SELECT 'not_null', 'author', 'author_name', count(*) - count(author_name), count(*)
    FROM author
    UNION ALL
    SELECT 'not_null', 'country', 'country_name', count(*) - count(country_name), count(*)
    FROM country
    UNION ALL
    SELECT 'not_null', 'book_language', 'language_name', count(*) - count(language_name), count(*)
    FROM book_language
    UNION ALL
    SELECT 'not_null', 'shipping_method', 'method_name', count(*) - count(method_name), count(*)
    FROM shipping_method
    UNION ALL
    SELECT 'not_null', 'order_line', 'order_id', count(*) - count(order_id), count(*)
    FROM order_line
    UNION ALL
    SELECT 'not_null', 'order_line', 'book_id', count(*) - count(book_id), count(*)
    FROM order_line
    UNION ALL
    SELECT 'not_null', 'cust_order', 'order_date', count(*) - count(order_date), count(*)
    FROM cust_order
    UNION ALL
    SELECT 'foreign_key', 'order_line', 'order_id',
           count(order_id) FILTER (order_id NOT IN (SELECT p.order_id FROM cust_order p)), count(*)
    FROM order_line
    UNION ALL
    SELECT 'foreign_key', 'order_line', 'book_id',
           count(book_id) FILTER (book_id NOT IN (SELECT p.book_id FROM book p)), count(*)
    FROM order_line
    UNION ALL
    SELECT 'foreign_key', 'order_history', 'order_id',
           count(order_id) FILTER (order_id NOT IN (SELECT p.order_id FROM cust_order p)), count(*)
    FROM order_history
    UNION ALL
    SELECT 'foreign_key', 'cust_order', 'customer_id',
           count(customer_id) FILTER (customer_id NOT IN (SELECT p.customer_id FROM shop_customer p)), count(*)
    FROM cust_order
    UNION ALL
    SELECT 'foreign_key', 'cust_order', 'shipping_method_id',
           count(shipping_method_id) FILTER (shipping_method_id NOT IN (SELECT p.method_id FROM shipping_method p)), count(*)
    FROM cust_order
    UNION ALL
    SELECT 'foreign_key', 'address', 'country_id',
           count(country_id) FILTER (country_id NOT IN (SELECT p.country_id FROM country p)), count(*)
    FROM address
    UNION ALL
    SELECT 'foreign_key', 'book', 'language_id',
           count(language_id) FILTER (language_id NOT IN (SELECT p.language_id FROM book_language p)), count(*)
    FROM book
    UNION ALL
    SELECT 'foreign_key', 'book_author', 'book_id',
           count(book_id) FILTER (book_id NOT IN (SELECT p.book_id FROM book p)), count(*)
    FROM book_author
    UNION ALL
    SELECT 'foreign_key', 'book_author', 'author_id',
           count(author_id) FILTER (author_id NOT IN (SELECT p.author_id FROM author p)), count(*)
    FROM book_author
    UNION ALL
    SELECT 'foreign_key', 'customer_address', 'customer_id',
           count(customer_id) FILTER (customer_id NOT IN (SELECT p.customer_id FROM shop_customer p)), count(*)
    FROM customer_address
    UNION ALL
    SELECT 'foreign_key', 'customer_address', 'address_id',
           count(address_id) FILTER (address_id NOT IN (SELECT p.address_id FROM address p)), count(*)
    FROM customer_address
    UNION ALL
    SELECT 'unique', 'order_line', '*', count(*) - count(DISTINCT (line_id)), count(*)
    FROM order_line
    UNION ALL
    SELECT 'unique', 'order_history', '*', count(*) - count(DISTINCT (history_id)), count(*)
    FROM order_history
    UNION ALL
    SELECT 'unique', 'cust_order', '*', count(*) - count(DISTINCT (order_id)), count(*)
    FROM cust_order
    UNION ALL
    SELECT 'unique', 'shop_customer', '*', count(*) - count(DISTINCT (customer_id, extract_date)), count(*)
    FROM shop_customer
    UNION ALL
    SELECT 'unique', 'address', '*', count(*) - count(DISTINCT (address_id, extract_date)), count(*)
    FROM address
    UNION ALL
    SELECT 'unique', 'customer_address', '*', count(*) - count(DISTINCT (customer_id, address_id, extract_date)), count(*)
    FROM customer_address
    UNION ALL
    SELECT 'unique', 'book', '*', count(*) - count(DISTINCT (book_id, extract_date)), count(*)
    FROM book
    UNION ALL
    SELECT 'unique', 'author', '*', count(*) - count(DISTINCT (author_id, extract_date)), count(*)
    FROM author
    UNION ALL
    SELECT 'unique', 'book_author', '*', count(*) - count(DISTINCT (book_id, author_id, extract_date)), count(*)
    FROM book_author
    UNION ALL
    SELECT 'unique', 'country', '*', count(*) - count(DISTINCT (country_id, extract_date)), count(*)
    FROM country
    UNION ALL
    SELECT 'unique', 'book_language', '*', count(*) - count(DISTINCT (language_id, extract_date)), count(*)
    FROM book_language
    UNION ALL
    SELECT 'unique', 'shipping_method', '*', count(*) - count(DISTINCT (method_id, extract_date)), count(*)
    FROM shipping_method
) AS report(constraint_type, table_name, column_name, violations, rows_checked)
