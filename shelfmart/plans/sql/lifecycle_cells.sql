SELECT received_month, delivered_month, country_id, method_id, count(*) AS order_count,
       count(m5) AS cancelled_orders, sum(days_pending)::BIGINT AS days_pending,
       sum(days_to_ship)::BIGINT AS days_to_ship, sum(days_to_deliver)::BIGINT AS days_to_deliver,
       sum(total_order_days)::BIGINT AS total_order_days
FROM lifecycles
JOIN (
    SELECT customer_id, arg_min(country_id, address_id) AS country_id FROM located_links GROUP BY 1
) USING (customer_id)
WHERE is_in_calendar AND method_id IS NOT NULL
GROUP BY ALL
