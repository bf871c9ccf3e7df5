SELECT extract_date AS run_date FROM cust_order UNION SELECT extract_date FROM order_history
