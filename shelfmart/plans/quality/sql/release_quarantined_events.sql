SELECT history_id, h.order_id,
       CASE
           WHEN o.order_id IS NULL OR o.extract_date > h.extract_date THEN 'orphan'
           WHEN status_date > h.extract_date THEN 'future'
       END AS hold_reason,
       h.extract_date AS held_on,
       (SELECT min(run_date)
        FROM log_runs
        WHERE run_date > h.extract_date AND run_date >= o.extract_date AND run_date >= status_date
          AND coalesce(status_date >= o.order_date, true)) AS released_on
FROM order_history h
LEFT JOIN cust_order o ON o.order_id = h.order_id
WHERE h.order_id IS NOT NULL AND status_date IS NOT NULL AND status_id BETWEEN 1 AND 6
  AND hold_reason IS NOT NULL
