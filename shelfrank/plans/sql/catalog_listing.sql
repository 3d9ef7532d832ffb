WITH shown AS (
    SELECT book_id, coalesce(nullif(title, ''), 'Unknown') AS title, authors FROM books
)
SELECT (row_number() OVER (ORDER BY book_id))::INT AS rank, *
FROM shown WHERE NOT starts_with(title, 'Book #') QUALIFY rank <= 30
