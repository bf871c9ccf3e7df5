SELECT visible_on, order_month, count(*) AS line_count, sum(amount)::DECIMAL(26, 2) AS revenue,
       count(*) FILTER (is_missed) AS missed_lines,
       (sum(amount) FILTER (is_missed))::DECIMAL(26, 2) AS missed_revenue
FROM (
    SELECT visible_on, order_month, revenue AS amount, coalesce(order_date <= watermark, true) AS is_missed
    FROM sales JOIN sales_runs ON run_date = visible_on
)
GROUP BY ALL
