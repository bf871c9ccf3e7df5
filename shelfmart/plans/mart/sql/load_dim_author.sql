SELECT row_number() OVER (ORDER BY first_seen, author_id) AS author_sk, author_id,
       coalesce(author_name, 'Unknown') AS author_name
FROM latest_authors
JOIN (SELECT author_id, min(extract_date) AS first_seen FROM author GROUP BY 1) USING (author_id)
