WITH pairs AS (
    SELECT user_id, book_id, avg(rating) AS rating FROM ratings
    WHERE user_id IS NOT NULL AND book_id IS NOT NULL AND rating BETWEEN 1 AND 5
    GROUP BY ALL
),
entries AS (
    SELECT *, row_number() OVER (PARTITION BY ranker, user_id ORDER BY slot, entry_id) AS place
    FROM (SELECT DISTINCT * FROM shown_books)
),
popularity AS (
    SELECT book_id, count(*) / (SELECT count(DISTINCT user_id) FROM pairs) AS share
    FROM pairs GROUP BY book_id
)
SELECT ranker, user_id, count(*) AS list_length,
       avg(-log2(greatest(coalesce(share, 0.5), 1e-10))) AS novelty
FROM entries LEFT JOIN popularity USING (book_id) GROUP BY ALL
