WITH sizes(table_name, row_count, measure_total) AS (
    SELECT 'fact_orders', count(*), sum(revenue) FROM loadable_sales
    UNION ALL
    SELECT 'fact_order_history', count(*), sum(total_order_days)::BIGINT
    FROM lifecycles SEMI JOIN located_links USING (customer_id)
    WHERE is_in_calendar AND method_id IS NOT NULL
    UNION ALL SELECT 'dim_date', DATE '2031-01-01' - DATE '2000-01-01' + 1, NULL
    UNION ALL SELECT 'dim_country', count(*), NULL FROM latest_countries
    UNION ALL SELECT 'dim_language', count(*), NULL FROM first_languages
    UNION ALL SELECT 'dim_shipping_method', count(*), NULL FROM first_methods
    UNION ALL SELECT 'dim_author', count(*), NULL FROM latest_authors
    UNION ALL SELECT 'dim_book', count(*), NULL FROM latest_books
    UNION ALL SELECT 'dim_customer', count(*), NULL FROM located_links
    UNION ALL SELECT 'author_book', count(*), NULL FROM authorship
    UNION ALL
    SELECT 'order_history_quarantine', count(*), NULL FROM judged_events WHERE verdict <> 'clean'
)
SELECT table_name, row_count, measure_total::DECIMAL(26, 2) AS measure_total, 0::BIGINT AS violations
FROM sizes
