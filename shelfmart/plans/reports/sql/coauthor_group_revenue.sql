WITH RECURSIVE circles(author_id, group_id) USING KEY (author_id) AS (
    SELECT DISTINCT author_id, author_id FROM authorship
    UNION ALL
    SELECT p.author_id, min(offered)
    FROM (SELECT book_id, min(group_id) AS offered FROM circles JOIN authorship USING (author_id) GROUP BY 1)
    JOIN authorship p USING (book_id)
    JOIN recurring.circles c ON c.author_id = p.author_id AND offered < c.group_id
    GROUP BY 1
)
SELECT group_id, (SELECT count(*) FROM circles c WHERE c.group_id = b.group_id) AS author_count,
       count(DISTINCT book_id) AS book_count, count(line_id) AS line_count,
       sum(revenue)::DECIMAL(26, 2) AS revenue
FROM (SELECT DISTINCT group_id, book_id FROM circles JOIN authorship USING (author_id)) b
LEFT JOIN sales USING (book_id)
GROUP BY group_id
