SELECT count(DISTINCT order_id) AS total_unique_orders,
       count(DISTINCT order_id) FILTER (status_id = 1) AS orders_with_step1,
       total_unique_orders - orders_with_step1 AS orders_missing_step1
FROM order_history
