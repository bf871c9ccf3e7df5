SELECT run_date, order_id, customer_id, shipping_method_id, f.method_id,
       max(status_date::DATE) FILTER (status_id = 1) AS m1,
       max(status_date::DATE) FILTER (status_id = 2) AS m2,
       max(status_date::DATE) FILTER (status_id = 3) AS m3,
       max(status_date::DATE) FILTER (status_id = 4) AS m4,
       max(status_date::DATE) FILTER (status_id = 5) AS m5,
       max(status_date::DATE) FILTER (status_id = 6) AS m6,
       max(status_id) AS status_id,
       (m5 IS NOT NULL)::INT AS is_cancelled,
       coalesce(m2 - m1, 0)::INT AS days_pending,
       coalesce(m3 - m2, 0)::INT AS days_to_ship,
       coalesce(m4 - m3, 0)::INT AS days_to_deliver,
       (coalesce(m4, m5, m6, today) - m1)::INT AS total_order_days,
       date_trunc('month', m1)::DATE AS received_month,
       date_trunc('month', coalesce(m4, DATE '1900-01-01'))::DATE AS delivered_month,
       year(least(m1, m2, m3, m4, m5, m6)) >= 2000
           AND year(greatest(m1, m2, m3, m4, m5, m6)) <= 2030 AS is_in_calendar
FROM valid_events_by_run
LEFT JOIN first_methods f ON f.method_id = shipping_method_id
GROUP BY run_date, today, order_id, customer_id, shipping_method_id, f.method_id
HAVING m1 IS NOT NULL
