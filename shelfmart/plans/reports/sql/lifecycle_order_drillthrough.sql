SELECT method_id, received_month,
       row_number() OVER (
           PARTITION BY method_id, received_month ORDER BY total_order_days DESC, order_id
       )::INT AS order_rank,
       order_id, status_id, days_pending, days_to_ship, days_to_deliver, total_order_days
FROM lifecycles
QUALIFY order_rank <= 10
