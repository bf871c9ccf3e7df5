SELECT h.*, o.order_date,
       CASE
           WHEN h.order_id IS NULL OR status_id IS NULL OR status_date IS NULL THEN 'null'
           WHEN o.order_id IS NULL THEN 'orphan'
           WHEN status_id NOT BETWEEN 1 AND 6 THEN 'invalid_status'
           WHEN status_date < o.order_date THEN 'before_order'
           WHEN status_date > TIMESTAMP '2026-01-01' THEN 'future'
           WHEN history_id > min(history_id) OVER copies THEN 'duplicate'
           ELSE 'clean'
       END AS verdict
FROM order_history h
LEFT JOIN cust_order o ON o.order_id = h.order_id
WINDOW copies AS (PARTITION BY h.order_id, status_id, status_date)
