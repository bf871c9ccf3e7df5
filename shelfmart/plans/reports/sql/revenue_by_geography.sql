SELECT level_name, country_id, country_name, city, revenue,
       revenue::DOUBLE / nullif((SELECT sum(s.revenue) FROM sales s), 0)::DOUBLE AS revenue_share,
       rank() OVER (PARTITION BY level_name ORDER BY revenue DESC)::INT AS revenue_rank
FROM (
    SELECT ['city', 'country', 'all'][bit_count(grouping(country_id, city)) + 1] AS level_name,
           country_id, city, sum(revenue)::DECIMAL(26, 2) AS revenue
    FROM sales LEFT JOIN homes USING (customer_id)
    GROUP BY ROLLUP (country_id, city)
)
LEFT JOIN latest_countries USING (country_id)
WHERE revenue IS NOT NULL
