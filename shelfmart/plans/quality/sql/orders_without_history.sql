SELECT order_id, order_date, customer_id FROM cust_order ANTI JOIN order_history USING (order_id)
