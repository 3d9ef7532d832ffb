WITH on_kept_books AS (
    SELECT * FROM ratings WHERE rating BETWEEN 1 AND 5
    QUALIFY count(book_id) OVER (PARTITION BY book_id) >= 3
),
clean AS (
    SELECT * FROM on_kept_books QUALIFY count(user_id) OVER (PARTITION BY user_id) >= 3
),
counts AS (
    SELECT 'ratings' AS dataset, count(*) AS rows_in, (SELECT count(*) FROM clean) AS rows_out
    FROM ratings
    UNION ALL SELECT 'books', count(*), count(*) FROM books
    UNION ALL SELECT 'tags', count(*), count(*) FROM tag_names
    UNION ALL SELECT 'book_tags', count(*), count(*) FROM book_tags
)
SELECT *, 100 * rows_out / nullif(rows_in, 0) AS retained_pct FROM counts
