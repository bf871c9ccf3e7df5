WITH months AS (
    SELECT country_id, order_month, sum(revenue)::DECIMAL(26, 2) AS revenue
    FROM sales LEFT JOIN homes USING (customer_id)
    WHERE order_date IS NOT NULL
    GROUP BY ALL
)
SELECT m.*,
       (SELECT sum(y.revenue) FROM months y
        WHERE y.country_id IS NOT DISTINCT FROM m.country_id
          AND year(y.order_month) = year(m.order_month) AND y.order_month <= m.order_month
       )::DECIMAL(26, 2) AS ytd_revenue,
       p.revenue AS prior_year_revenue,
       (m.revenue - p.revenue)::DOUBLE / nullif(p.revenue, 0)::DOUBLE AS growth
FROM months m
LEFT JOIN months p
  ON p.country_id IS NOT DISTINCT FROM m.country_id AND p.order_month = m.order_month - INTERVAL 1 YEAR
