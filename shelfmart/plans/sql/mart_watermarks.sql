SELECT run_date, lag(run_date, 1, DATE '2000-01-01') OVER (ORDER BY run_date) AS watermark
FROM mart_runs
