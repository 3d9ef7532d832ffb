WITH valid AS (
    SELECT * FROM ratings
    WHERE user_id IS NOT NULL AND book_id IS NOT NULL AND rating BETWEEN 1 AND 5
)
SELECT user_id, 'User ' || user_id AS display_name, count(*) AS rating_count,
       avg(rating) AS avg_rating,
       CASE WHEN count(*) >= 20 THEN 'power_user' WHEN count(*) >= 10 THEN 'active'
            WHEN count(*) > 0 THEN 'casual' END AS profile_type
FROM valid GROUP BY user_id
