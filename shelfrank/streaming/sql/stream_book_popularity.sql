WITH updates AS (
    SELECT DISTINCT * FROM rating_updates
    WHERE user_id IS NOT NULL AND book_id IS NOT NULL AND rating BETWEEN 1 AND 5
),
newest AS (
    SELECT * FROM updates QUALIFY row_number() OVER (
        PARTITION BY user_id, book_id ORDER BY rated_at DESC NULLS LAST, update_id DESC) = 1
)
SELECT book_id, count(*) AS rating_count, avg(rating) AS avg_rating, max(rated_at) AS last_rated_at
FROM newest GROUP BY book_id
