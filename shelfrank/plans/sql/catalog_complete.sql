WITH valid AS (
    SELECT * FROM ratings
    WHERE user_id IS NOT NULL AND book_id IS NOT NULL AND rating BETWEEN 1 AND 5
),
tagged AS (
    SELECT books.*, coalesce(tags, '') AS tags
    FROM books LEFT JOIN (
        SELECT source_book_id, string_agg(tag_name, ' ' ORDER BY tag_name) AS tags
        FROM book_tags JOIN tag_names USING (tag_id) WHERE tag_name <> '' GROUP BY ALL
    ) USING (source_book_id)
),
complete AS (
    SELECT * REPLACE (if(isnan(average_rating), NULL, average_rating) AS average_rating,
                      if(isnan(original_publication_year), NULL, original_publication_year)
                          AS original_publication_year),
           false AS is_placeholder
    FROM tagged
    UNION ALL BY NAME
    SELECT DISTINCT book_id, 'Book #' || book_id AS title, '' AS tags, true AS is_placeholder
    FROM valid ANTI JOIN books USING (book_id)
)
SELECT * EXCLUDE (is_placeholder), coalesce(nullif(title, ''), 'Unknown') AS display_title,
       is_placeholder
FROM complete
