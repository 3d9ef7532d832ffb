WITH pairs AS (
    SELECT user_id, book_id, avg(rating) AS rating FROM ratings
    WHERE user_id IS NOT NULL AND book_id IS NOT NULL AND rating BETWEEN 1 AND 5
    GROUP BY ALL
),
sides AS (
    SELECT *, ((1000003 * user_id::HUGEINT + 7919 * book_id::HUGEINT + 42) % 100 + 100) % 100 >= 80
                  AS is_test
    FROM pairs
)
SELECT user_id, count(*) FILTER (is_test) AS test_count,
       coalesce(list(book_id ORDER BY book_id) FILTER (NOT is_test), []) AS rated_books,
       coalesce(list(book_id ORDER BY book_id) FILTER (is_test AND rating >= 3), []) AS relevant_books
FROM sides GROUP BY user_id HAVING test_count > 0
