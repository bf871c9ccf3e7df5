WITH spans AS (
    SELECT method_id, m1 AS opens,
           if(coalesce(m4, m5, m6) < m1, m1, coalesce(m4, m5, m6)) AS closes
    FROM lifecycles
), days AS (
    SELECT DISTINCT method_id, unnest([opens, closes]) AS backlog_date FROM spans
)
SELECT d.method_id, backlog_date,
       count(*) FILTER (opens = backlog_date) AS opened_orders,
       count(*) FILTER (closes = backlog_date) AS closed_orders,
       count(*) FILTER (closes IS NULL OR closes > backlog_date) AS open_orders
FROM days d
JOIN spans s ON s.method_id IS NOT DISTINCT FROM d.method_id AND opens <= backlog_date
GROUP BY ALL
