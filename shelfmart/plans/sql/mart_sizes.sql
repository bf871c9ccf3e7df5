-- Every row that the mart ever holds, with the runs during which it does, counted per run.
WITH clean AS (
    SELECT run_date, min(history_id) AS history_id
    FROM valid_events_by_run GROUP BY run_date, order_id, status_id, status_date
), stored(table_name, since, until, measure) AS (
    SELECT 'dim_date', DATE '0001-01-01', NULL::DATE, NULL::DECIMAL(26, 2)
    FROM range(DATE '2031-01-01' - DATE '2000-01-01' + 1)
    UNION ALL SELECT 'dim_country', min(extract_date), NULL, NULL FROM country GROUP BY country_id
    UNION ALL SELECT 'dim_language', extract_date, NULL, NULL FROM first_languages
    UNION ALL SELECT 'dim_shipping_method', extract_date, NULL, NULL FROM first_methods
    UNION ALL SELECT 'dim_author', min(extract_date), NULL, NULL FROM author GROUP BY author_id
    UNION ALL SELECT 'dim_book', extract_date, NULL, NULL FROM first_books
    UNION ALL SELECT 'dim_customer', start_date, NULL, NULL FROM customer_versions
    UNION ALL SELECT 'author_book', loaded_on, NULL, NULL FROM bridge_pairs
    UNION ALL SELECT 'fact_orders', loaded_on, NULL, revenue FROM mart_sales
    UNION ALL
    SELECT 'fact_order_history', run_date, lead(run_date) OVER (PARTITION BY order_id ORDER BY run_date),
           total_order_days
    FROM mart_upserts
    UNION ALL
    SELECT 'order_history_quarantine', run_date, run_date + 1, NULL
    FROM order_history JOIN mart_runs ON extract_date <= run_date ANTI JOIN clean USING (run_date, history_id)
)
SELECT run_date, t.table_name, count(s.table_name) AS row_count,
       sum(measure)::DECIMAL(26, 2) AS measure_total
FROM (
    SELECT run_date, unnest([
        'dim_date', 'dim_country', 'dim_language', 'dim_shipping_method', 'dim_author', 'dim_book',
        'dim_customer', 'author_book', 'fact_orders', 'fact_order_history', 'order_history_quarantine'
    ]) AS table_name
    FROM mart_runs
) t
LEFT JOIN stored s
  ON s.table_name = t.table_name AND since <= run_date AND run_date < coalesce(until, DATE '9999-12-31')
GROUP BY ALL
