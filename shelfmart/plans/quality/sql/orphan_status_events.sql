SELECT * EXCLUDE (extract_date) FROM order_history ANTI JOIN cust_order USING (order_id)
