WITH pairs AS (
    SELECT user_id, book_id, avg(rating) AS rating FROM ratings
    WHERE user_id IS NOT NULL AND book_id IS NOT NULL AND rating BETWEEN 1 AND 5
    GROUP BY ALL
),
relevant AS (
    SELECT * FROM pairs WHERE rating >= 3
),
entries AS (
    SELECT *, row_number() OVER (PARTITION BY ranker, user_id ORDER BY slot, entry_id) AS place
    FROM (SELECT DISTINCT * FROM shown_books)
),
wanted AS (
    SELECT user_id, count(*) AS wanted FROM relevant GROUP BY user_id
)
SELECT ranker, user_id, k, count(rating) FILTER (place <= k) AS hits,
       hits / least(k, count(*)) AS precision_at_k, hits / wanted AS recall_at_k,
       if(hits = 0, 0, 2 / (1 / precision_at_k + 1 / recall_at_k)) AS f1_at_k
FROM entries JOIN wanted USING (user_id) LEFT JOIN relevant USING (user_id, book_id),
     (VALUES (5), (10), (20)) cutoffs(k)
GROUP BY ranker, user_id, k, wanted
