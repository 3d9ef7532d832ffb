WITH pairs AS (
    SELECT user_id, book_id, avg(rating) AS rating FROM ratings
    WHERE user_id IS NOT NULL AND book_id IS NOT NULL AND rating BETWEEN 1 AND 5
    GROUP BY ALL
)
SELECT book_id, count(*) AS rating_count, avg(rating) AS avg_rating
FROM pairs ANTI JOIN books USING (book_id) GROUP BY book_id
