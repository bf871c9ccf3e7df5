SELECT history_id, order_id, status_id, status_date,
       CASE verdict
           WHEN 'null' THEN 'NULL value in critical column'
           WHEN 'orphan' THEN 'Orphaned: order_id not found in cust_order'
           WHEN 'invalid_status' THEN 'Invalid status_id: not in order_status table'
           WHEN 'before_order' THEN printf(
               'Temporal violation: status_date (%s) is before order_date (%s)',
               strftime(status_date, '%Y-%m-%d %H:%M:%S'), order_date::VARCHAR)
           WHEN 'future' THEN 'Future status_date: recorded beyond today'
           WHEN 'duplicate' THEN 'Duplicate row: same order_id + status_id + status_date'
       END AS reject_reason,
       if(verdict = 'clean', NULL, TIMESTAMP '2026-01-01') AS quarantine_date
FROM judged_events
