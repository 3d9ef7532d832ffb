WITH pairs AS (
    SELECT user_id, book_id, avg(rating) AS rating FROM ratings
    WHERE user_id IS NOT NULL AND book_id IS NOT NULL AND rating BETWEEN 1 AND 5
    GROUP BY ALL
),
cells AS (
    SELECT user_id, book_id, rating, avg(rating) OVER (PARTITION BY user_id) AS user_mean,
           if(abs(rating - user_mean) <= 1e-9, 0, rating - user_mean) AS cell
    FROM pairs
)
SELECT user_id, book_id, rating, user_mean, cell AS centered,
       cell / if(deviation < 1e-9, 1, deviation) AS z_score
FROM (SELECT *, stddev_samp(rating) OVER (PARTITION BY user_id) AS deviation FROM cells)
