WITH valid AS (
    SELECT * FROM ratings
    WHERE user_id IS NOT NULL AND book_id IS NOT NULL AND rating BETWEEN 1 AND 5
),
updates AS (
    SELECT DISTINCT * FROM rating_updates
    WHERE user_id IS NOT NULL AND book_id IS NOT NULL AND rating BETWEEN 1 AND 5
)
SELECT user_id, book_id, rating, rated_at,
       CASE WHEN bool_and(update_id IS NOT NULL) OVER pair THEN 'inserted'
            WHEN update_id IS NOT NULL THEN 'updated' ELSE 'kept' END AS outcome
FROM (SELECT * FROM valid UNION ALL BY NAME SELECT * FROM updates)
WINDOW pair AS (PARTITION BY user_id, book_id)
QUALIFY row_number() OVER (
    pair ORDER BY rated_at DESC NULLS LAST, update_id DESC NULLS LAST, rating DESC) = 1
