SELECT * FROM lifecycles_by_run WHERE run_date IS NULL
