SELECT books.*, coalesce(tags, '') AS tags
FROM books LEFT JOIN (
    SELECT source_book_id, string_agg(tag_name, ' ' ORDER BY tag_name) AS tags
    FROM book_tags JOIN tag_names USING (tag_id) WHERE tag_name <> '' GROUP BY ALL
) USING (source_book_id)
