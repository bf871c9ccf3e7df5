WITH windows AS (
    SELECT run_date,
           greatest(DATE '2000-01-01',
                    (SELECT max(order_date) FROM cust_order
                     WHERE extract_date <= r.watermark AND order_date <= r.watermark)) - 30 AS since
    FROM sales_runs r
)
SELECT line_id, order_id, book_id, customer_id, method_id, date_sk, total_revenue,
       min(run_date) AS loaded_on
FROM loadable_sales JOIN windows ON visible_on <= run_date AND order_date >= since
WHERE is_active
GROUP BY ALL
