SELECT history_id, order_id, order_date, status_date, (status_date::DATE - order_date)::INT AS day_diff
FROM judged_events
WHERE day_diff < 0
