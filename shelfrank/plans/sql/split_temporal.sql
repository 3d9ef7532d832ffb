WITH valid AS (
    SELECT * FROM ratings
    WHERE user_id IS NOT NULL AND book_id IS NOT NULL AND rating BETWEEN 1 AND 5
),
dated AS (
    SELECT user_id, book_id, avg(rating) AS rating, max(rated_at) AS rated_at FROM valid GROUP BY ALL
)
SELECT *, if(row_number() OVER (ORDER BY rated_at NULLS LAST, user_id, book_id)
                 <= 4 * count(*) OVER () // 5, 'train', 'test') AS split
FROM dated
