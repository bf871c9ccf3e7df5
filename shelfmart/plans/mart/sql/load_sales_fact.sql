WITH loaded AS (
    SELECT line_id, min(run_date) AS loaded_on
    FROM loadable_sales JOIN sales_runs ON visible_on <= run_date AND order_date > watermark
    WHERE is_active
    GROUP BY line_id
)
SELECT row_number() OVER (ORDER BY loaded_on, date_sk, line_id) AS order_line_sk, line_id, order_id,
       book_id, customer_id,
       (SELECT min(address_id) FROM located_links l
        WHERE l.customer_id = s.customer_id AND status_id = 1) AS address_id,
       method_id, date_sk, price, quantity, total_revenue, loaded_on
FROM loadable_sales s JOIN loaded USING (line_id)
