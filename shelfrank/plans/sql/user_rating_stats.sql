WITH raw AS (
    SELECT user_id, book_id, CASE WHEN isfinite(rating) THEN rating END AS rating FROM ratings
)
SELECT user_id, count(rating) AS rating_count, avg(rating) AS avg_rating,
       stddev_samp(rating) AS std_rating, count(DISTINCT book_id) AS distinct_books
FROM raw WHERE user_id IS NOT NULL GROUP BY user_id
