SELECT grain, period_start,
       row_number() OVER (PARTITION BY grain, period_start ORDER BY quantity DESC, book_id)::INT AS sales_rank,
       book_id, title, quantity, revenue
FROM (
    SELECT grain, date_trunc(grain, order_date)::DATE AS period_start, book_id, title,
           sum(quantity)::BIGINT AS quantity, sum(revenue)::DECIMAL(26, 2) AS revenue
    FROM sales JOIN latest_books USING (book_id), unnest(['day', 'month', 'quarter', 'year']) AS g(grain)
    WHERE order_date IS NOT NULL AND quantity IS NOT NULL
    GROUP BY ALL
)
QUALIFY sales_rank <= 10
