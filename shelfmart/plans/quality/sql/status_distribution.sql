WITH counts AS (
    SELECT status_value, count(*) AS total_records
    FROM order_history JOIN statuses USING (status_id)
    GROUP BY ALL
), total AS (SELECT sum(total_records) AS n FROM counts)
SELECT counts.*, ((20000 * total_records + n) // (2 * n) * 0.01)::DECIMAL(5, 2) AS percentage
FROM counts, total
