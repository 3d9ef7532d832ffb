SELECT book_id, title, authors, count(*) AS review_count, avg(score) AS avg_score
FROM books JOIN reviews USING (title)
WHERE reviewer_id IS NOT NULL AND score BETWEEN 1 AND 5
GROUP BY ALL
