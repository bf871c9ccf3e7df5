SELECT received_month, delivered_month, order_count,
       (SELECT count(*) FROM lifecycles o WHERE o.received_month = c.received_month) AS cohort_orders,
       (SELECT nullif(count(*) FILTER (o.delivered_month <= c.delivered_month
                                       AND o.delivered_month <> DATE '1900-01-01'), 0) / count(*)
        FROM lifecycles o WHERE o.received_month = c.received_month) AS cumulative_share
FROM (SELECT received_month, delivered_month, count(*) AS order_count FROM lifecycles GROUP BY ALL) c
