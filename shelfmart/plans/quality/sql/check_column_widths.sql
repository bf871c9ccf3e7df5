SELECT table_name, row_id, extract_date, column_name, length(value)::INT AS actual_length, max_length
FROM master_texts
JOIN (VALUES
    ('author_name', 300), ('title', 500), ('isbn13', 20), ('first_name', 100), ('last_name', 100),
    ('email', 200), ('street_number', 20), ('street_name', 200), ('city', 100)
) AS widths(column_name, max_length) USING (column_name)
WHERE length(value) > max_length
