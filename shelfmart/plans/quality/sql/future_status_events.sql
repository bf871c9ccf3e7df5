SELECT * EXCLUDE (extract_date) FROM order_history WHERE status_date > TIMESTAMP '2026-01-01'
