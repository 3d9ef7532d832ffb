WITH valid AS (
    SELECT * FROM ratings
    WHERE user_id IS NOT NULL AND book_id IS NOT NULL AND rating BETWEEN 1 AND 5
)
SELECT (SELECT count(*) FROM (SELECT book_id FROM books UNION SELECT book_id FROM valid)) AS book_count,
       (SELECT count(DISTINCT book_id) FROM valid ANTI JOIN books USING (book_id)) AS placeholder_count,
       count(DISTINCT user_id) AS user_count, count(*) AS rating_count
FROM valid
