SELECT country_id, country_name, count(*) AS order_count, count(m4 - m3) AS reached_orders,
       avg(days_to_deliver) AS avg_days_all, avg(m4 - m3) AS avg_days_reached
FROM lifecycles LEFT JOIN homes USING (customer_id)
GROUP BY ALL
