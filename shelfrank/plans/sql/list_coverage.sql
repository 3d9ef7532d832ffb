SELECT ranker, count(DISTINCT user_id) AS user_count, count(DISTINCT book_id) AS shown_count,
       count(DISTINCT book_id) FILTER (book_id NOT IN (SELECT book_id FROM books)) AS unknown_count,
       coalesce(shown_count / (SELECT nullif(count(*), 0) FROM books), 0) AS coverage,
       coalesce((shown_count - unknown_count) / (SELECT nullif(count(*), 0) FROM books), 0)
           AS catalog_coverage
FROM shown_books GROUP BY ranker
