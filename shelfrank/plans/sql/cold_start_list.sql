WITH valid AS (
    SELECT * FROM ratings
    WHERE user_id IS NOT NULL AND book_id IS NOT NULL AND rating BETWEEN 1 AND 5
),
rated AS (
    SELECT book_id, title, authors, image_url,
           if(isnan(average_rating), NULL, average_rating) AS average_rating
    FROM books SEMI JOIN valid USING (book_id)
)
SELECT (row_number() OVER (ORDER BY average_rating DESC NULLS LAST, book_id))::INT AS rank, *,
       coalesce(average_rating, 3) AS predicted_rating, 0.3::DOUBLE AS confidence,
       'Popular book — highly rated by many readers' AS explanation
FROM rated QUALIFY rank <= 10
