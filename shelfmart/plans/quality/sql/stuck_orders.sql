SELECT history_id, order_id, status_date AS received_date,
       (DATE '2026-01-01' - status_date::DATE)::INT AS days_stuck
FROM order_history
WHERE order_id IS NOT NULL
QUALIFY status_id = 1 AND max(status_id) OVER (PARTITION BY order_id) = 1 AND days_stuck > 30
