WITH pairs AS (
    SELECT user_id, book_id, avg(rating) AS rating FROM ratings
    WHERE user_id IS NOT NULL AND book_id IS NOT NULL AND rating BETWEEN 1 AND 5
    GROUP BY ALL
)
SELECT (row_number() OVER (ORDER BY round(avg(rating), 9) DESC, count(*) DESC, book_id))::INT AS rank,
       book_id, avg(rating) AS predicted_rating, count(*) AS rating_count, 0.3::DOUBLE AS confidence
FROM pairs GROUP BY book_id QUALIFY rank <= 10
