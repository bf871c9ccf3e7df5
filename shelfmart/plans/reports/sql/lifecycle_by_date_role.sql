SELECT date_role, date_trunc('month', coalesce(reached_on, DATE '1900-01-01'))::DATE AS role_month,
       count(*) AS order_count, count(m5) AS cancelled_orders,
       sum(total_order_days)::BIGINT AS total_order_days
FROM (
    SELECT *, unnest([m1, m2, m3, m4, m5, m6]) AS reached_on,
           unnest(['received', 'pending', 'in_progress', 'delivered', 'cancelled', 'returned']) AS date_role
    FROM lifecycles
)
GROUP BY ALL
