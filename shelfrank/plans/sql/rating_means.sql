WITH pairs AS (
    SELECT user_id, book_id, avg(rating) AS rating FROM ratings
    WHERE user_id IS NOT NULL AND book_id IS NOT NULL AND rating BETWEEN 1 AND 5
    GROUP BY ALL
)
SELECT 'user' AS scope, user_id, NULL::BIGINT AS book_id, count(*) AS rating_count,
       avg(rating) AS mean_rating
FROM pairs GROUP BY user_id
UNION ALL SELECT 'book', NULL, book_id, count(*), avg(rating) FROM pairs GROUP BY book_id
UNION ALL SELECT 'global', NULL, NULL, count(*), avg(rating) FROM pairs HAVING count(*) > 0
