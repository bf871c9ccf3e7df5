SELECT received_month, count(*) AS order_count, count(m2) AS reached_orders,
       avg(days_pending) AS avg_days_all, avg(m2 - m1) AS avg_days_reached, max(m2 - m1)::INT AS max_days
FROM lifecycles
GROUP BY ROLLUP (received_month)
