SELECT ['day', 'month', 'quarter', 'year', 'all'][bit_count(grouping(y, q, m, order_date)) + 1] AS level_name,
       y AS order_year, q AS order_quarter, m AS order_month, order_date, count(*) AS line_count,
       sum(price)::DECIMAL(26, 2) AS price_sum, sum(quantity)::BIGINT AS quantity,
       sum(revenue)::DECIMAL(26, 2) AS revenue
FROM (SELECT *, order_year AS y, quarter(order_date)::INT AS q, month(order_date)::INT AS m FROM sales)
GROUP BY ROLLUP (y, q, m, order_date)
HAVING count(*) > 0
