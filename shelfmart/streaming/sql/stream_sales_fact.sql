SELECT row_number() OVER (ORDER BY l.extract_date, date_sk, line_id) AS order_line_sk, line_id,
       s.order_id, s.book_id, customer_id, method_id, date_sk, s.price, s.quantity, total_revenue
FROM loadable_sales s JOIN order_line l USING (line_id)
WHERE is_active
