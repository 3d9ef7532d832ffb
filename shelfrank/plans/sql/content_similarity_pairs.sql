WITH pairs AS (
    SELECT user_id, book_id, avg(rating) AS rating FROM ratings
    WHERE user_id IS NOT NULL AND book_id IS NOT NULL AND rating BETWEEN 1 AND 5
    GROUP BY ALL
),
tagged AS (
    SELECT books.*, coalesce(tags, '') AS tags
    FROM books LEFT JOIN (
        SELECT source_book_id, string_agg(tag_name, ' ' ORDER BY tag_name) AS tags
        FROM book_tags JOIN tag_names USING (tag_id) WHERE tag_name <> '' GROUP BY ALL
    ) USING (source_book_id)
),
texts AS (
    SELECT book_id,
           trim(regexp_replace(concat_ws(' ', title, authors, tags), '[\t-\r\x{85}\p{Z}]+', ' ', 'g'), ' ')
               AS content
    FROM tagged WHERE book_id IN (SELECT book_id FROM pairs)
),
words AS (
    SELECT book_id, unnest(regexp_extract_all(lower(content), '[\p{L}\p{N}_]{2,}')) AS term FROM texts
),
counts AS (
    SELECT book_id, term, count(*) AS occurrences FROM words
    WHERE term NOT IN (SELECT word FROM stop_words) GROUP BY ALL
),
vocabulary AS (
    SELECT term, count(*) AS doc_count, sum(occurrences)::BIGINT AS term_count,
           ln((1 + (SELECT count(*) FROM texts)) / (1 + count(*))) + 1 AS idf
    FROM counts GROUP BY term HAVING count(*) <= 0.8 * (SELECT count(*) FROM texts)
    ORDER BY term_count DESC, term LIMIT 5000
),
weights AS (
    SELECT book_id, term, occurrences,
           occurrences * idf / sqrt(sum(pow(occurrences * idf, 2)) OVER (PARTITION BY book_id)) AS weight
    FROM counts JOIN vocabulary USING (term)
)
SELECT a.book_id AS book_a, b.book_id AS book_b, sum(a.weight * b.weight) AS similarity,
       count(*) AS shared_terms
FROM weights a JOIN weights b USING (term) WHERE a.book_id < b.book_id
GROUP BY ALL HAVING round(similarity, 9) >= 0.8
