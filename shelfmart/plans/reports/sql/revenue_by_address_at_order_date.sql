WITH places AS (
    SELECT customer_id, extract_date, country_id, city
    FROM customer_address JOIN address USING (address_id, extract_date)
    WHERE status_id = 1
    QUALIFY row_number() OVER (PARTITION BY customer_id, extract_date ORDER BY address_id) = 1
), credited AS (
    SELECT revenue, country_id, city,
           (country_id, city) IS DISTINCT FROM
               first((country_id, city)) OVER (PARTITION BY line_id ORDER BY extract_date DESC) AS has_moved
    FROM sales LEFT JOIN places USING (customer_id)
    QUALIFY row_number() OVER (
        PARTITION BY line_id
        ORDER BY if(extract_date <= order_date, extract_date, NULL) DESC NULLS LAST, extract_date
    ) = 1
)
SELECT country_id, city, count(*) AS line_count, sum(revenue)::DECIMAL(26, 2) AS revenue,
       (sum(revenue) FILTER (has_moved))::DECIMAL(26, 2) AS moved_revenue
FROM credited
GROUP BY ALL
