SELECT extract_date, verdict, event_count, order_count,
       ((20000 * event_count + n) // (2 * n) * 0.01)::DECIMAL(5, 2) AS percentage
FROM (
    SELECT extract_date, verdict, count(*) AS event_count, count(DISTINCT order_id) AS order_count
    FROM judged_events
    GROUP BY ALL
)
JOIN (SELECT extract_date, count(*) AS n FROM order_history GROUP BY ALL) USING (extract_date)
