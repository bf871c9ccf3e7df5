SELECT * EXCLUDE (extract_date) FROM order_history ANTI JOIN statuses USING (status_id)
