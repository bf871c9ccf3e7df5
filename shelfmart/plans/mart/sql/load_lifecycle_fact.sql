WITH loaded AS (
    SELECT *, min(run_date) OVER (PARTITION BY order_id) AS first_loaded_on
    FROM lifecycle_facts_by_run
    WHERE run_date IN (FROM log_runs) AND is_in_calendar AND method_id IS NOT NULL
      AND customer_id IN (SELECT customer_id FROM located_links)
    QUALIFY run_date = max(run_date) OVER (PARTITION BY order_id)
)
SELECT row_number() OVER (ORDER BY first_loaded_on, order_id) AS history_sk,
       * EXCLUDE (run_date, is_in_calendar)
FROM loaded
