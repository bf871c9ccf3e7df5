SELECT count(*) - count(order_id) AS null_order_id,
       count(*) - count(status_id) AS null_status_id,
       count(*) - count(status_date) AS null_status_date,
       count(*) AS total_rows
FROM order_history
