SELECT 'order_line' AS table_name, extract_date, count(*) AS row_count, count(DISTINCT line_id) AS distinct_ids,
       5 * count(*) - count(line_id) - count(order_id) - count(book_id) - count(price) -
           count(quantity) AS null_cells
FROM order_line GROUP BY extract_date
UNION ALL
SELECT 'order_history', extract_date, count(*), count(DISTINCT history_id),
       4 * count(*) - count(history_id) - count(order_id) - count(status_id) - count(status_date)
FROM order_history GROUP BY extract_date
UNION ALL
SELECT 'cust_order', extract_date, count(*), count(DISTINCT order_id),
       4 * count(*) - count(order_id) - count(order_date) - count(customer_id) -
           count(shipping_method_id)
FROM cust_order GROUP BY extract_date
UNION ALL
SELECT 'shop_customer', extract_date, count(*), count(DISTINCT customer_id),
       4 * count(*) - count(customer_id) - count(first_name) - count(last_name) - count(email)
FROM shop_customer GROUP BY extract_date
UNION ALL
SELECT 'address', extract_date, count(*), count(DISTINCT address_id),
       5 * count(*) - count(address_id) - count(street_number) - count(street_name) - count(city) -
           count(country_id)
FROM address GROUP BY extract_date
UNION ALL
SELECT 'customer_address', extract_date, count(*), count(DISTINCT customer_id),
       3 * count(*) - count(customer_id) - count(address_id) - count(status_id)
FROM customer_address GROUP BY extract_date
UNION ALL
SELECT 'book', extract_date, count(*), count(DISTINCT book_id),
       7 * count(*) - count(book_id) - count(title) - count(isbn13) - count(language_id) -
           count(num_pages) - count(publication_date) - count(publisher_name)
FROM book GROUP BY extract_date
UNION ALL
SELECT 'author', extract_date, count(*), count(DISTINCT author_id),
       2 * count(*) - count(author_id) - count(author_name)
FROM author GROUP BY extract_date
UNION ALL
SELECT 'book_author', extract_date, count(*), count(DISTINCT book_id),
       2 * count(*) - count(book_id) - count(author_id)
FROM book_author GROUP BY extract_date
UNION ALL
SELECT 'country', extract_date, count(*), count(DISTINCT country_id),
       2 * count(*) - count(country_id) - count(country_name)
FROM country GROUP BY extract_date
UNION ALL
SELECT 'book_language', extract_date, count(*), count(DISTINCT language_id),
       3 * count(*) - count(language_id) - count(language_code) - count(language_name)
FROM book_language GROUP BY extract_date
UNION ALL
SELECT 'shipping_method', extract_date, count(*), count(DISTINCT method_id),
       3 * count(*) - count(method_id) - count(method_name) - count(cost)
FROM shipping_method GROUP BY extract_date
