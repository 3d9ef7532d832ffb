SELECT DISTINCT update_id, user_id, book_id, rating, rated_at,
       CASE WHEN rating IS NULL OR isnan(rating) THEN 'no_rating'
            WHEN rating < 1 OR rating > 5 THEN 'out_of_range'
            WHEN book_id IS NULL THEN 'no_book'
            WHEN user_id IS NULL THEN 'no_user' ELSE 'accepted' END AS status
FROM rating_updates
