SELECT DISTINCT * FROM shown_books s
WHERE EXISTS (
    SELECT 1 FROM ratings r
    WHERE r.user_id = s.user_id AND r.book_id = s.book_id AND r.rating BETWEEN 3 AND 5
      AND epoch_us(r.rated_at) - epoch_us(s.shown_at) BETWEEN 0 AND 14 * 86400000000 - 1
)
