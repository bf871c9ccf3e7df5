SELECT order_id, max(status_date) FILTER (status_id = 1) AS received_at,
       min(status_date) FILTER (status_id > 1) AS moved_at,
       (coalesce(moved_at::DATE, DATE '2026-01-01') - received_at::DATE)::INT AS days_waiting,
       if(moved_at IS NULL, 'open', 'resolved') AS alert_state
FROM order_history
WHERE order_id IS NOT NULL AND status_id BETWEEN 1 AND 6 AND status_date <= TIMESTAMP '2026-01-01'
GROUP BY order_id
HAVING days_waiting > 30
