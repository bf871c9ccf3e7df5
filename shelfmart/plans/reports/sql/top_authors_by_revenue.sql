SELECT row_number() OVER (ORDER BY revenue DESC, author_id)::INT AS revenue_rank, *
FROM (
    SELECT author_id, author_name, count(DISTINCT book_id) AS books_sold,
           sum(quantity)::BIGINT AS quantity, sum(revenue)::DECIMAL(26, 2) AS revenue
    FROM sales JOIN authorship USING (book_id)
    GROUP BY ALL
)
WHERE revenue IS NOT NULL
QUALIFY revenue_rank <= 10
