SELECT *
FROM (VALUES
    (1, 'Order Received'), (2, 'Pending Delivery'), (3, 'Delivery In Progress'),
    (4, 'Delivered'), (5, 'Cancelled'), (6, 'Returned')
) AS codes(status_id, status_value)
