SELECT order_month, book_id, country_id, method_id, count(*) AS line_count,
       sum(price)::DECIMAL(26, 2) AS price_sum, sum(quantity)::BIGINT AS quantity,
       sum(revenue)::DECIMAL(26, 2) AS revenue
FROM loadable_sales
JOIN (
    SELECT customer_id, arg_min(country_id, address_id) AS country_id
    FROM located_links WHERE status_id = 1 GROUP BY 1
) USING (customer_id)
GROUP BY ALL
