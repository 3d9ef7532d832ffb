WITH raw AS (
    SELECT user_id, book_id, CASE WHEN isfinite(rating) THEN rating END AS rating FROM ratings
),
size AS (
    SELECT count(*) AS total_ratings, count(DISTINCT user_id) AS unique_users,
           count(DISTINCT book_id) AS unique_books,
           total_ratings / nullif(unique_users, 0) AS rows_per_user,
           total_ratings / nullif(unique_books, 0) AS rows_per_book,
           avg(rating) AS rating_mean, stddev_samp(rating) AS rating_std,
           min(rating) AS rating_min, max(rating) AS rating_max
    FROM raw
),
shares AS (
    SELECT rating, count(*) / sum(count(*)) OVER () AS share FROM raw
    WHERE rating IS NOT NULL GROUP BY rating
),
stars AS (
    SELECT first(rating ORDER BY share DESC, rating) AS rating_mode,
           -sum(share * log2(share + 1e-10)) AS rating_entropy
    FROM shares
),
matrix AS (
    SELECT count(*) FILTER (mean <> 0) AS non_zero_cells,
           1 - non_zero_cells / nullif(count(DISTINCT user_id) * count(DISTINCT book_id), 0) AS sparsity
    FROM (SELECT user_id, book_id, avg(rating) AS mean FROM raw
          WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL)
),
user_activity AS (
    SELECT avg(n) AS user_count_mean, median(n) AS user_count_median, stddev_samp(n) AS user_count_std,
           min(n) AS user_count_min, max(n) AS user_count_max,
           avg(mean) AS user_avg_mean, stddev_samp(mean) AS user_avg_std
    FROM (SELECT count(rating) AS n, avg(rating) AS mean FROM raw
          WHERE user_id IS NOT NULL GROUP BY user_id)
),
book_activity AS (
    SELECT avg(n) AS book_count_mean, median(n) AS book_count_median, stddev_samp(n) AS book_count_std,
           min(n) AS book_count_min, max(n) AS book_count_max,
           avg(mean) AS book_avg_mean, stddev_samp(mean) AS book_avg_std
    FROM (SELECT count(rating) AS n, avg(rating) AS mean FROM raw
          WHERE book_id IS NOT NULL GROUP BY book_id)
)
SELECT * EXCLUDE (top_share),
       len(list_filter([sparsity > 0.99, top_share > 0.5, user_count_median < 3,
                        book_count_median < 3], lambda holds: holds))::INT AS warning_count
FROM size, stars, matrix, user_activity, book_activity, (SELECT max(share) AS top_share FROM shares)
