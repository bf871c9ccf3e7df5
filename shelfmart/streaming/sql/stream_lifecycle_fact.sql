SELECT * EXCLUDE (run_date, is_in_calendar, customer_id, method_id)
FROM lifecycle_facts_by_run
WHERE run_date IS NULL
