WITH valid AS (
    SELECT * FROM ratings
    WHERE user_id IS NOT NULL AND book_id IS NOT NULL AND rating BETWEEN 1 AND 5
),
pairs AS (
    SELECT user_id, book_id, avg(rating) AS rating FROM valid
    WHERE ((1000003 * user_id::HUGEINT + 7919 * book_id::HUGEINT + 42) % 100 + 100) % 100 < 80
    GROUP BY ALL
),
cells AS (
    SELECT user_id, book_id, rating, avg(rating) OVER (PARTITION BY user_id) AS user_mean,
           if(abs(rating - user_mean) <= 1e-9, 0, rating - user_mean) AS cell
    FROM pairs
),
units AS (
    SELECT user_id, book_id, cell / nullif(sqrt(sum(cell * cell) OVER (PARTITION BY user_id)), 0) AS weight
    FROM cells
),
cosines AS (
    SELECT a.user_id, b.user_id AS neighbor_id, sum(a.weight * b.weight) AS similarity
    FROM units a JOIN units b USING (book_id) WHERE a.user_id <> b.user_id
    GROUP BY ALL HAVING round(similarity, 9) <> 0
),
placed AS (
    SELECT *, (SELECT count(DISTINCT user_id) FROM pairs) - 1 - count(*) OVER own AS zeros,
           row_number() OVER (own ORDER BY round(similarity, 9) DESC, neighbor_id) AS place
    FROM cosines WINDOW own AS (PARTITION BY user_id)
),
lists AS (
    SELECT user_id, list({user_id: neighbor_id, similarity: similarity} ORDER BY place) AS similar_users
    FROM placed WHERE place + if(similarity < 0, zeros, 0) <= 5 GROUP BY user_id
),
users AS (
    SELECT user_id, count(*) AS rating_count, avg(rating) AS avg_rating FROM valid GROUP BY user_id
)
SELECT user_id, 'User ' || user_id AS display_name, rating_count, avg_rating,
       CASE WHEN rating_count >= 20 THEN 'power_user' WHEN rating_count >= 10 THEN 'active'
            ELSE 'casual' END AS profile_type,
       coalesce(similar_users, []) AS similar_users
FROM users LEFT JOIN lists USING (user_id)
