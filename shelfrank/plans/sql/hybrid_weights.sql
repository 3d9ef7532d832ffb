WITH pairs AS (
    SELECT user_id, book_id, avg(rating) AS rating FROM ratings
    WHERE user_id IS NOT NULL AND book_id IS NOT NULL AND rating BETWEEN 1 AND 5
    GROUP BY ALL
),
everyone AS (
    SELECT user_id FROM ratings UNION SELECT user_id FROM rec_requests
)
SELECT user_id, count(book_id) AS rating_count,
       if(rating_count = 0, 0.2, 0.3 + 0.04 * least(rating_count, 10))::DOUBLE AS cf_weight,
       1 - cf_weight AS cb_weight
FROM everyone LEFT JOIN pairs USING (user_id) WHERE user_id IS NOT NULL GROUP BY user_id
