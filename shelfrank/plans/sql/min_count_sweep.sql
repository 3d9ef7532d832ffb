WITH settings AS (
    SELECT * FROM (VALUES (1), (3), (5), (10)) b(min_book_ratings),
                  (VALUES (1), (3), (5), (10)) u(min_user_ratings)
),
on_kept_books AS (
    SELECT * FROM settings, ratings WHERE rating BETWEEN 1 AND 5
    QUALIFY count(book_id) OVER (PARTITION BY min_book_ratings, min_user_ratings, book_id)
        >= min_book_ratings
),
kept AS (
    SELECT * FROM on_kept_books
    QUALIFY count(user_id) OVER (PARTITION BY min_book_ratings, min_user_ratings, user_id)
        >= min_user_ratings
)
SELECT min_book_ratings, min_user_ratings, count(rating) AS rows_kept,
       count(DISTINCT user_id) AS user_count, count(DISTINCT book_id) AS book_count,
       100 * rows_kept / (SELECT nullif(count(*), 0) FROM ratings) AS retained_pct,
       count(DISTINCT (user_id, book_id)) / nullif(user_count * book_count, 0) AS density
FROM settings LEFT JOIN kept USING (min_book_ratings, min_user_ratings)
GROUP BY min_book_ratings, min_user_ratings
