SELECT order_id, customer_id, shipping_method_id,
       coalesce(max(day_key) FILTER (status_id = 1), 19000101) AS pending_sk,
       coalesce(max(day_key) FILTER (status_id = 2), 19000101) AS processing_sk,
       coalesce(max(day_key) FILTER (status_id = 3), 19000101) AS shipped_sk,
       coalesce(max(day_key) FILTER (status_id = 4), 19000101) AS delivered_sk,
       coalesce(max(day_key) FILTER (status_id = 5), 19000101) AS cancelled_sk
FROM (SELECT *, strftime(status_date, '%Y%m%d')::INT AS day_key FROM order_history)
JOIN cust_order USING (order_id)
WHERE status_id BETWEEN 1 AND 6 AND order_id IN (SELECT order_id FROM order_line)
GROUP BY ALL
