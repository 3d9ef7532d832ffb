WITH pairs AS (
    SELECT reviewer_id AS user_id, title AS book_id, avg(score) AS rating FROM reviews
    WHERE reviewer_id IS NOT NULL AND title IS NOT NULL AND score BETWEEN 1 AND 5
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
)
SELECT a.user_id AS reviewer_a, b.user_id AS reviewer_b, sum(a.weight * b.weight) AS similarity,
       least(greatest(similarity, 0), 1) AS display_value
FROM units a JOIN units b USING (book_id)
GROUP BY a.user_id, b.user_id HAVING round(similarity, 9) <> 0
