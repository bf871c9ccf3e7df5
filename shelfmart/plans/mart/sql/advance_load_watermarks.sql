SELECT run_date, table_name,
       CASE table_name
           WHEN 'order_history' THEN last_load_date
           WHEN 'cust_order' THEN run_date
           ELSE TIMESTAMP '2000-01-01'
       END AS last_load_date
FROM log_watermarks, unnest(['order_history', 'cust_order', 'customer', 'author', 'book']) AS t(table_name)
WHERE run_date IN (FROM log_runs)
