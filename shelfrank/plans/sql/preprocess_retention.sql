WITH by_book AS (
    SELECT *, coalesce(rating BETWEEN 1 AND 5, false) AS on_scale,
           count(book_id) FILTER (rating BETWEEN 1 AND 5) OVER (PARTITION BY book_id) >= 3 AS book_kept
    FROM ratings
),
judged AS (
    SELECT CASE WHEN rating IS NULL OR isnan(rating) THEN 'no_rating'
                WHEN NOT on_scale THEN 'out_of_range'
                WHEN NOT book_kept THEN 'sparse_book'
                WHEN count(user_id) FILTER (on_scale AND book_kept) OVER (PARTITION BY user_id) < 3
                    THEN 'sparse_user'
                ELSE 'kept' END AS rule
    FROM by_book
)
SELECT count(*) AS rows_in,
       count(*) FILTER (rule = 'no_rating') AS no_rating,
       count(*) FILTER (rule = 'out_of_range') AS out_of_range,
       count(*) FILTER (rule = 'sparse_book') AS sparse_book,
       count(*) FILTER (rule = 'sparse_user') AS sparse_user,
       count(*) FILTER (rule = 'kept') AS rows_out,
       100 * rows_out / nullif(rows_in, 0) AS retained_pct
FROM judged
