WITH pairs AS (
    SELECT user_id, book_id, avg(rating) AS rating FROM ratings
    WHERE user_id IS NOT NULL AND book_id IS NOT NULL AND rating BETWEEN 1 AND 5
    GROUP BY ALL
),
cells AS (
    SELECT user_id, book_id, rating, avg(rating) OVER (PARTITION BY user_id) AS user_mean,
           if(abs(rating - user_mean) <= 1e-9, 0, rating - user_mean) AS cell
    FROM pairs
),
units AS (
    SELECT book_id, user_id, cell / nullif(sqrt(sum(cell * cell) OVER (PARTITION BY book_id)), 0) AS weight
    FROM cells
),
cosines AS (
    SELECT a.book_id, b.book_id AS neighbor_id, sum(a.weight * b.weight) AS similarity
    FROM units a JOIN units b USING (user_id) WHERE a.book_id <> b.book_id
    GROUP BY ALL HAVING round(similarity, 9) <> 0
),
placed AS (
    SELECT *, (SELECT count(DISTINCT book_id) FROM pairs) - 1 - count(*) OVER own AS zeros,
           row_number() OVER (own ORDER BY round(similarity, 9) DESC, neighbor_id) AS place
    FROM cosines WINDOW own AS (PARTITION BY book_id)
)
SELECT book_id, neighbor_id, (place + if(similarity < 0, zeros, 0))::INT AS rank, similarity
FROM placed WHERE rank <= 50
