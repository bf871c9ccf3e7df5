SELECT *, if(avg_days_reached IS NULL, NULL, rank() OVER (ORDER BY avg_days_reached DESC))::INT AS delay_rank
FROM (
    SELECT method_id, coalesce(method_name, 'Unknown') AS method_name, count(*) AS order_count,
           count((m3 - m2) + (m4 - m3)) AS reached_orders,
           avg(days_to_ship + days_to_deliver) AS avg_days_all,
           avg((m3 - m2) + (m4 - m3)) AS avg_days_reached
    FROM lifecycles LEFT JOIN first_methods USING (method_id)
    GROUP BY 1, 2
)
