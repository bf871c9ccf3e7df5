-- A null run_date stands for one run over everything at 2026-01-01.
SELECT run_date, today, h.*, o.customer_id, o.shipping_method_id
FROM order_history h
JOIN cust_order o USING (order_id)
JOIN (SELECT run_date, run_date AS today FROM mart_runs UNION ALL SELECT NULL, DATE '2026-01-01')
  ON greatest(h.extract_date, o.extract_date) <= coalesce(run_date, DATE '9999-12-31')
WHERE status_id BETWEEN 1 AND 6
  AND status_date <= today
  AND (order_date IS NULL OR status_date >= order_date)
