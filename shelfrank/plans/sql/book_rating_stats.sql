WITH raw AS (
    SELECT user_id, book_id, CASE WHEN isfinite(rating) THEN rating END AS rating FROM ratings
)
SELECT book_id, count(rating) AS rating_count, avg(rating) AS avg_rating,
       stddev_samp(rating) AS std_rating, count(DISTINCT user_id) AS distinct_users,
       book_id IN (SELECT book_id FROM books) AS in_catalog
FROM raw WHERE book_id IS NOT NULL GROUP BY book_id
