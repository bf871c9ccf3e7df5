SELECT *, order_count / (SELECT count(*) FROM cust_order) AS order_share,
       rank() OVER (ORDER BY order_count DESC)::INT AS usage_rank
FROM (
    SELECT method_id, coalesce(method_name, 'Unknown') AS method_name, count(*) AS order_count
    FROM cust_order LEFT JOIN first_methods ON method_id = shipping_method_id
    GROUP BY 1, 2
)
