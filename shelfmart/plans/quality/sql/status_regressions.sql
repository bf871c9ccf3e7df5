WITH numbered AS (
    SELECT *, row_number() OVER (ORDER BY order_id, status_date NULLS FIRST, history_id) AS n
    FROM order_history
)
SELECT e.* EXCLUDE (extract_date, n), p.status_id AS prev_status_id, p.status_date AS prev_status_date
FROM numbered e
JOIN numbered p ON p.n = e.n - 1 AND p.order_id IS NOT DISTINCT FROM e.order_id
WHERE e.status_id < p.status_id AND e.status_id NOT BETWEEN 5 AND 6
