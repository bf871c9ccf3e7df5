SELECT run_date, is_in_calendar, order_id, customer_id, method_id,
       strftime(m1, '%Y%m%d')::INT AS order_received_sk,
       coalesce(strftime(m2, '%Y%m%d')::INT, 19000101) AS pending_delivery_sk,
       coalesce(strftime(m3, '%Y%m%d')::INT, 19000101) AS in_progress_sk,
       coalesce(strftime(m4, '%Y%m%d')::INT, 19000101) AS delivered_sk,
       coalesce(strftime(m5, '%Y%m%d')::INT, 19000101) AS cancelled_sk,
       coalesce(strftime(m6, '%Y%m%d')::INT, 19000101) AS returned_sk,
       days_pending, days_to_ship, days_to_deliver, total_order_days,
       status_value AS current_status, is_cancelled
FROM lifecycles_by_run
JOIN statuses USING (status_id)
