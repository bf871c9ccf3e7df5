SELECT * EXCLUDE (history_id, extract_date), count(*) AS occurrences
FROM order_history
GROUP BY ALL
HAVING occurrences >= 2
