WITH valid AS (
    SELECT * FROM ratings
    WHERE user_id IS NOT NULL AND book_id IS NOT NULL AND rating BETWEEN 1 AND 5
)
SELECT user_id, book_id, count(*) AS row_count, sum(rating) AS rating_sum, avg(rating) AS rating_mean,
       if(abs(sum(centered)) <= 1e-9, 0, sum(centered)) AS centered_sum
FROM (SELECT *, rating - avg(rating) OVER (PARTITION BY user_id) AS centered FROM valid)
GROUP BY ALL
