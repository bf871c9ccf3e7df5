WITH uses(table_name, row_id, extract_date, column_name, id, parent) AS (
    SELECT 'order_line', line_id, extract_date, unnest(['order_id', 'book_id']),
           unnest([order_id, book_id]), unnest(['cust_order', 'book'])
    FROM order_line
    UNION ALL
    SELECT 'cust_order', order_id, extract_date, unnest(['customer_id', 'shipping_method_id']),
           unnest([customer_id, shipping_method_id]), unnest(['shop_customer', 'shipping_method'])
    FROM cust_order
    UNION ALL
    SELECT 'book_author', book_id, extract_date, unnest(['book_id', 'author_id']),
           unnest([book_id, author_id]), unnest(['book', 'author'])
    FROM book_author
    UNION ALL
    SELECT 'customer_address', customer_id, extract_date, unnest(['customer_id', 'address_id']),
           unnest([customer_id, address_id]), unnest(['shop_customer', 'address'])
    FROM customer_address
    UNION ALL
    SELECT 'order_history', history_id, extract_date, 'order_id', order_id, 'cust_order'
    FROM order_history
    UNION ALL
    SELECT 'address', address_id, extract_date, 'country_id', country_id, 'country' FROM address
    UNION ALL
    SELECT 'book', book_id, extract_date, 'language_id', language_id, 'book_language' FROM book
), known(parent, id) AS (
    SELECT 'cust_order', order_id FROM cust_order
    UNION SELECT 'book', book_id FROM book
    UNION SELECT 'author', author_id FROM author
    UNION SELECT 'shop_customer', customer_id FROM shop_customer
    UNION SELECT 'address', address_id FROM address
    UNION SELECT 'country', country_id FROM country
    UNION SELECT 'book_language', language_id FROM book_language
    UNION SELECT 'shipping_method', method_id FROM shipping_method
)
SELECT table_name, row_id, extract_date, column_name, id::VARCHAR AS bad_value,
       column_name || ' not found in ' || parent AS reject_reason
FROM uses ANTI JOIN known USING (parent, id)
WHERE id IS NOT NULL
