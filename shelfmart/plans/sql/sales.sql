SELECT l.line_id, l.order_id, l.book_id, l.price, l.quantity, l.price * l.quantity AS revenue,
       o.order_date, o.customer_id, o.shipping_method_id,
       year(o.order_date)::INT AS order_year,
       date_trunc('month', o.order_date)::DATE AS order_month,
       greatest(l.extract_date, o.extract_date) AS visible_on
FROM order_line l
JOIN cust_order o USING (order_id)
