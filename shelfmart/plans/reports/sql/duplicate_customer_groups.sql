WITH RECURSIVE traits AS (
    SELECT customer_id,
           [translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')] AS trait
    FROM latest_customers
    WHERE trait[1] NOT IN ('', 'none@shop.invalid')
    UNION
    SELECT customer_id, [first_name, last_name, address_id::VARCHAR]
    FROM latest_customers JOIN customer_address USING (customer_id)
    WHERE first_name <> '' AND last_name <> ''
), masters(customer_id, master_customer_id) USING KEY (customer_id) AS (
    SELECT customer_id, customer_id FROM latest_customers
    UNION ALL
    SELECT t.customer_id, min(offered)
    FROM (SELECT trait, min(master_customer_id) AS offered FROM masters JOIN traits USING (customer_id) GROUP BY 1)
    JOIN traits t USING (trait)
    JOIN recurring.masters m ON m.customer_id = t.customer_id AND offered < m.master_customer_id
    GROUP BY 1
)
SELECT *, count(*) OVER (PARTITION BY master_customer_id) AS group_size FROM masters
