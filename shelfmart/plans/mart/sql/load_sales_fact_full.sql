SELECT row_number() OVER (ORDER BY date_sk, line_id) AS order_line_sk, line_id, order_id, book_id,
       customer_id,
       (SELECT min(address_id) FROM located_links l WHERE l.customer_id = s.customer_id) AS address_id,
       method_id, date_sk, price, quantity, total_revenue
FROM loadable_sales s
