SELECT order_date, shipping_method_id, count(*) AS line_count, sum(quantity)::BIGINT AS quantity,
       sum(revenue)::DECIMAL(26, 2) AS revenue
FROM sales
GROUP BY ALL
