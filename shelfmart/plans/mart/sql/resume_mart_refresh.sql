SELECT table_name, row_count, measure_total, 0::BIGINT AS repeated_keys,
       CASE table_name
           WHEN 'fact_orders' THEN run_date::TIMESTAMP
           WHEN 'fact_order_history' THEN (SELECT max(last_load_date) FROM log_watermarks)
       END AS last_load_date
FROM mart_sizes
QUALIFY run_date = max(run_date) OVER ()
