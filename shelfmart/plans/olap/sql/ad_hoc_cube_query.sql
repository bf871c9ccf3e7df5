SELECT grouping(date_year, shipping_name, customer_country)::INT AS totalled,
       date_year, shipping_name, country_id AS customer_country_id, customer_country,
       sum(quantity)::BIGINT AS sales_quantity, sum(revenue)::DECIMAL(26, 2) AS sales_revenue,
       nullif(count(is_cancelled), 0) AS lifecycle_order_count,
       avg(is_cancelled) AS lifecycle_cancellation_rate,
       avg(days) AS lifecycle_avg_days_to_deliver_reached
FROM (
    SELECT *, coalesce(method_name, 'Unknown') AS shipping_name,
           coalesce(country_name, 'Unknown') AS customer_country
    FROM (
        SELECT order_year AS date_year, customer_id, shipping_method_id, quantity, revenue FROM sales
        UNION ALL BY NAME
        SELECT year(m1)::INT AS date_year, customer_id, shipping_method_id, is_cancelled, m4 - m3 AS days
        FROM lifecycles
    )
    LEFT JOIN homes USING (customer_id)
    LEFT JOIN first_methods ON method_id = shipping_method_id
)
GROUP BY ROLLUP (date_year, shipping_name, (country_id, customer_country))
HAVING count(*) > 0
