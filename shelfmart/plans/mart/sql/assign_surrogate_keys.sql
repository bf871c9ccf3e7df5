SELECT line_id, extract_date, row_number() OVER (ORDER BY extract_date, line_id) AS order_line_sk
FROM order_line
