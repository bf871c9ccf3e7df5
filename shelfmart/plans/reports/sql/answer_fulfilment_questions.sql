WITH cells AS (
    SELECT *, strftime(received_month, '%Y-%m') AS month
    FROM lifecycle_cells JOIN first_methods USING (method_id) JOIN latest_countries USING (country_id)
), shares(question, member, member_name, order_count, measure) AS (
    SELECT 'shipping_usage', method_id::VARCHAR, method_name, order_count, order_count FROM cells
    UNION ALL
    SELECT 'shipping_delays', method_id::VARCHAR, method_name, order_count, days_to_ship + days_to_deliver FROM cells
    UNION ALL SELECT 'pending_time', month, NULL, order_count, days_pending FROM cells
    UNION ALL SELECT 'shipping_time', month, NULL, order_count, days_to_ship FROM cells
    UNION ALL SELECT 'cancellations', month, NULL, order_count, cancelled_orders FROM cells
    UNION ALL SELECT 'delivery_time', country_id::VARCHAR, country_name, order_count, days_to_deliver FROM cells
), answers AS (
    SELECT question, member, member_name, sum(order_count)::BIGINT AS orders, sum(measure)::BIGINT AS total,
           total / if(question = 'shipping_usage', (SELECT sum(order_count) FROM cells), orders) AS answer
    FROM shares
    GROUP BY question, ROLLUP ((member, member_name))
)
SELECT question, coalesce(member, 'all') AS member, member_name, orders AS order_count,
       total AS measure_total, answer,
       if(member IS NULL, NULL, rank() OVER (PARTITION BY question, member IS NULL ORDER BY answer DESC))::INT
           AS member_rank
FROM answers
