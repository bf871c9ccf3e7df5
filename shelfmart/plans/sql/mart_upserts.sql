-- Each order as each refresh that could load it saw it.
SELECT DISTINCT order_id, run_date, total_order_days, m1, m4
FROM lifecycles_by_run o
JOIN first_methods m ON m.method_id = o.method_id AND m.extract_date <= run_date
JOIN customer_versions c ON c.customer_id = o.customer_id AND c.start_date <= run_date
WHERE is_in_calendar
