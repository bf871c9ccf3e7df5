WITH steps AS (
    SELECT order_id, status_id, max(status_date) AS reached_at, max(history_id) AS history_id
    FROM judged_events WHERE verdict = 'clean' GROUP BY ALL
), progress AS (
    SELECT order_id, max(status_id) AS status_id, any_value(history_id) FILTER (status_id = 1) AS history_id,
           map_from_entries(list((status_id, reached_at))) AS reached
    FROM steps GROUP BY order_id
)
SELECT order_id, customer_id, shipping_method_id, history_id,
       reached[1] AS order_received_date, reached[2] AS pending_delivery_date,
       reached[3] AS in_progress_date, reached[4] AS delivered_date,
       reached[5] AS cancelled_date, reached[6] AS returned_date,
       status_value AS current_status, (cancelled_date IS NOT NULL)::INT AS is_cancelled
FROM progress JOIN cust_order USING (order_id) JOIN statuses USING (status_id)
