SELECT received_quarter, count(*) AS order_count, count(m3 - m2) AS reached_orders,
       avg(days_to_ship) AS avg_days_all, avg(m3 - m2) AS avg_days_reached,
       median(m3 - m2)::DOUBLE AS median_days_reached
FROM (SELECT *, date_trunc('quarter', m1)::DATE AS received_quarter FROM lifecycles)
GROUP BY ROLLUP (received_quarter)
