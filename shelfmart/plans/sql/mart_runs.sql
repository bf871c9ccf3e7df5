SELECT extract_date AS run_date FROM order_line
UNION SELECT extract_date FROM order_history
UNION SELECT extract_date FROM cust_order
UNION SELECT extract_date FROM shop_customer
UNION SELECT extract_date FROM address
UNION SELECT extract_date FROM customer_address
UNION SELECT extract_date FROM book
UNION SELECT extract_date FROM author
UNION SELECT extract_date FROM book_author
UNION SELECT extract_date FROM country
UNION SELECT extract_date FROM book_language
UNION SELECT extract_date FROM shipping_method
