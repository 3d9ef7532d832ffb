WITH valid AS (
    SELECT * FROM ratings
    WHERE user_id IS NOT NULL AND book_id IS NOT NULL AND rating BETWEEN 1 AND 5
),
updates AS (
    SELECT DISTINCT * FROM rating_updates
    WHERE user_id IS NOT NULL AND book_id IS NOT NULL AND rating BETWEEN 1 AND 5
),
totals AS (
    SELECT user_id, count(*) AS rating_count, avg(rating) AS avg_rating,
           count(update_id) AS new_ratings, rating_count - new_ratings AS earlier
    FROM (SELECT * FROM valid UNION ALL BY NAME SELECT * FROM updates) GROUP BY user_id
)
SELECT * EXCLUDE (earlier),
       CASE WHEN rating_count >= 20 THEN 'power_user' WHEN rating_count >= 10 THEN 'active'
            WHEN rating_count > 0 THEN 'casual' END AS profile_type,
       CASE WHEN earlier >= 20 THEN 'power_user' WHEN earlier >= 10 THEN 'active'
            WHEN earlier > 0 THEN 'casual' END AS previous_type
FROM totals
