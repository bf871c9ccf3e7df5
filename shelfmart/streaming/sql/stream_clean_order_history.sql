SELECT order_id, status_id, status_date, verdict, count(*) AS event_count FROM judged_events GROUP BY ALL
