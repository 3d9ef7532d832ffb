WITH sources AS (
    SELECT 'ratings' AS source, user_id::VARCHAR AS reader, book_id::VARCHAR AS book, rating FROM ratings
    UNION ALL
    SELECT 'reviews', reviewer_id, title, score FROM reviews
),
cells AS (
    SELECT source, reader, book, avg(rating) AS mean
    FROM sources
    WHERE reader IS NOT NULL AND book IS NOT NULL AND isfinite(rating)
    GROUP BY ALL
)
SELECT
    source,
    count(DISTINCT reader) AS user_count,
    count(DISTINCT book) AS book_count,
    user_count * book_count AS total_cells,
    count(*) FILTER (WHERE mean != 0) AS non_zero_cells,
    non_zero_cells / nullif(total_cells, 0) AS density,
    1 - density AS sparsity
FROM (VALUES ('ratings'), ('reviews')) AS named(source)
LEFT JOIN cells USING (source)
GROUP BY source
