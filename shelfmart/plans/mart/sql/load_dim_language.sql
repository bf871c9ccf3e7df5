SELECT row_number() OVER (ORDER BY extract_date, language_id) AS language_sk, * EXCLUDE (extract_date)
FROM first_languages
