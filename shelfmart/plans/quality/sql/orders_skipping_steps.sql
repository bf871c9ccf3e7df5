SELECT order_id FROM order_history WHERE status_id = 4 AND order_id IS NOT NULL
EXCEPT
SELECT order_id FROM order_history WHERE status_id BETWEEN 2 AND 3
