SELECT grouping(method_id, received_year)::INT AS totalled, method_id, received_year,
       count(*) AS order_count, count(m5) AS cancelled_orders, sum(days_pending)::BIGINT AS days_pending,
       sum(days_to_ship)::BIGINT AS days_to_ship, sum(days_to_deliver)::BIGINT AS days_to_deliver,
       sum(total_order_days)::BIGINT AS total_order_days
FROM (SELECT *, year(m1)::INT AS received_year FROM lifecycles)
GROUP BY CUBE (method_id, received_year)
HAVING count(*) > 0
