WITH on_kept_titles AS (
    SELECT reviewer_id, title, score AS rating FROM reviews WHERE score BETWEEN 1 AND 5
    QUALIFY count(title) OVER (PARTITION BY title) >= 3
)
SELECT * FROM on_kept_titles QUALIFY count(reviewer_id) OVER (PARTITION BY reviewer_id) >= 3
