SELECT table_name, row_id, extract_date, column_name, value AS bad_value,
       CASE
           WHEN contains(value, '??') THEN 'corrupted'
           WHEN replace(value, ' ', '') = '' THEN 'empty'
           WHEN regexp_matches(letters, '\p{Latin}') AND regexp_matches(letters, '\P{Latin}')
               THEN 'mixed_script'
       END AS reject_reason
FROM (SELECT *, regexp_replace(value, '\P{L}', '', 'g') AS letters FROM master_texts)
WHERE column_name NOT IN ('isbn13', 'email', 'street_number') AND reject_reason IS NOT NULL
