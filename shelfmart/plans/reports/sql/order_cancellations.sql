SELECT received_month, count(*) AS order_count, count(m5) AS cancelled_orders,
       avg(is_cancelled) AS cancellation_rate
FROM lifecycles
GROUP BY ROLLUP (received_month)
