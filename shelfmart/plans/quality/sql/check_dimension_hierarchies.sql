WITH members AS (
    SELECT 'city' AS attribute, city AS member, country_id FROM latest_addresses
    UNION ALL SELECT 'country_name', country_name, country_id FROM latest_countries
    UNION ALL SELECT 'title', title, NULL FROM latest_books
    UNION ALL SELECT 'publisher_name', publisher_name, NULL FROM first_books
    UNION ALL SELECT 'method_name', method_name, NULL FROM first_methods
)
SELECT if(member IS NULL, 'null_key', 'duplicate_key') AS problem, attribute, member,
       count(*) AS row_count
FROM members
GROUP BY attribute, member
HAVING member IS NULL OR count(DISTINCT country_id) > 1
UNION ALL
SELECT 'missing_parent', 'country_id', country_id::VARCHAR, count(*)
FROM latest_addresses ANTI JOIN country USING (country_id)
WHERE country_id IS NOT NULL
GROUP BY country_id
