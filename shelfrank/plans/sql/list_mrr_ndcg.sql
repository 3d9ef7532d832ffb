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
ideal AS (
    SELECT user_id, sum(1 / log2(place + 1)) AS plain, sum(rating / log2(place + 1)) AS graded
    FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY rating DESC) AS place FROM relevant)
    WHERE place <= 10 GROUP BY user_id
)
SELECT ranker, user_id, coalesce(1 / min(place) FILTER (rating IS NOT NULL), 0) AS reciprocal_rank,
       sum(if(place <= 10 AND rating IS NOT NULL, 1 / log2(place + 1), 0)) / plain AS ndcg,
       sum(if(place <= 10 AND rating IS NOT NULL, rating / log2(place + 1), 0)) / graded AS ndcg_graded
FROM entries JOIN ideal USING (user_id) LEFT JOIN relevant USING (user_id, book_id)
GROUP BY ranker, user_id, plain, graded
