WITH days AS (
    SELECT day::DATE AS day,
           CASE WHEN strftime(day, '%m-%d') = '01-01' THEN 'New Year'
                WHEN strftime(day, '%m-%d') = '05-01' THEN 'May Day'
                WHEN strftime(day, '%m-%d') IN ('12-25', '12-26') THEN 'Winter Feast'
                WHEN month(day) = 11 AND isodow(day) = 5 AND (day(day) + 6) // 7 = 4 THEN 'Book Friday'
           END AS holiday_name
    FROM range(DATE '2000-01-01', DATE '2031-01-01', INTERVAL 1 DAY) d(day)
    UNION ALL SELECT DATE '1900-01-01', NULL
), final_orders AS (
    SELECT * FROM mart_upserts QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY run_date DESC) = 1
), entries(day, kind, revenue) AS (
    SELECT order_date, 'line', revenue FROM mart_sales
    UNION ALL SELECT day, 'day', NULL FROM days
    UNION ALL SELECT m1, 'receipt', NULL FROM final_orders
    UNION ALL SELECT coalesce(m4, DATE '1900-01-01'), 'delivery', NULL FROM final_orders
)
SELECT year(day)::INT AS year_number, isodow(day) > 5 AS is_weekend, holiday_name,
       holiday_name IS NOT NULL AS is_holiday, count(*) FILTER (kind = 'day') AS day_count,
       count(*) FILTER (kind = 'line') AS line_count, sum(revenue)::DECIMAL(26, 2) AS revenue,
       count(*) FILTER (kind = 'receipt') AS received_orders,
       count(*) FILTER (kind = 'delivery') AS delivered_orders
FROM entries JOIN days USING (day)
GROUP BY ALL
