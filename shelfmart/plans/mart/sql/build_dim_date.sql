WITH days AS (
    SELECT unnest(generate_series(
        make_date(year(min(order_date)), 1, 1), make_date(year(max(order_date)), 12, 31), INTERVAL 1 DAY
    ))::DATE AS d
    FROM cust_order
    UNION SELECT DATE '1900-01-01'
)
SELECT strftime(d, '%Y%m%d')::INT AS date_sk, d AS calendar_date, day(d)::INT AS day_of_month,
       day(d) || if(day(d) // 10 = 1, 'th', coalesce(['st', 'nd', 'rd'][day(d) % 10], 'th')) AS day_suffix,
       (dayofweek(d) + 1)::INT AS day_of_week, dayname(d) AS day_name,
       row_number() OVER (PARTITION BY year(d), month(d), dayofweek(d) ORDER BY d)::INT AS dow_in_month,
       dayofyear(d)::INT AS day_of_year,
       count(*) FILTER (dayofweek(d) = 0 OR dayofyear(d) = 1)
           OVER (PARTITION BY year(d) ORDER BY d)::INT AS week_of_year,
       count(*) FILTER (dayofweek(d) = 0 OR day(d) = 1)
           OVER (PARTITION BY year(d), month(d) ORDER BY d)::INT AS week_of_month,
       month(d)::INT AS month_number, monthname(d) AS month_name,
       quarter(d)::INT AS quarter_number, 'Q' || quarter(d) AS quarter_name,
       year(d)::INT AS year_number, strftime(d, '%m/%d/%Y') AS standard_date,
       dayofweek(d) IN (0, 6) AS is_weekend, false AS is_holiday, NULL::VARCHAR AS holiday_name
FROM days
