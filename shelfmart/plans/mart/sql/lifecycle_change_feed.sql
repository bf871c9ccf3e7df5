SELECT run_date, order_id,
       CASE
           WHEN lag(run_date) OVER runs IS NULL THEN 'insert'
           WHEN milestones IS DISTINCT FROM lag(milestones) OVER runs THEN 'update'
           WHEN coalesce(m4, m5, m6) IS NULL THEN 'aged'
       END AS change_type,
       status_id, total_order_days
FROM (SELECT *, [m1, m2, m3, m4, m5, m6] AS milestones FROM lifecycles_by_run)
WHERE run_date IN (FROM log_runs)
WINDOW runs AS (PARTITION BY order_id ORDER BY run_date)
QUALIFY change_type IS NOT NULL
