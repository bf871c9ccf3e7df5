SELECT year(order_date)::INT AS order_year, coalesce(status_value, 'No History') AS current_status,
       count(*) AS order_count, coalesce(sum(lines), 0)::BIGINT AS line_count,
       sum(amount)::DECIMAL(26, 2) AS revenue, sum(cost)::DECIMAL(26, 2) AS shipping_cost
FROM cust_order
LEFT JOIN (SELECT order_id, count(*) AS lines, sum(revenue) AS amount FROM sales GROUP BY 1) USING (order_id)
LEFT JOIN (
    SELECT order_id, max(status_id) AS status_id FROM judged_events WHERE verdict = 'clean' GROUP BY 1
) USING (order_id)
LEFT JOIN statuses USING (status_id)
LEFT JOIN first_methods ON method_id = shipping_method_id
GROUP BY 1, 2
