WITH on_kept_books AS (
    SELECT * FROM ratings WHERE rating BETWEEN 1 AND 5
    QUALIFY count(book_id) OVER (PARTITION BY book_id) >= 3
)
SELECT * FROM on_kept_books QUALIFY count(user_id) OVER (PARTITION BY user_id) >= 3
