WITH raw AS (
    SELECT 'ratings' AS source, user_id::TEXT AS user_id, book_id::TEXT AS book_id,
           if(isfinite(rating), rating, NULL) AS rating
    FROM ratings
    UNION ALL SELECT 'reviews', reviewer_id, title, if(isfinite(score), score, NULL) FROM reviews
),
measured AS (
    SELECT source, 'sparsity' AS check_name,
           1 - count(*) FILTER (mean <> 0) / (count(DISTINCT user_id) * count(DISTINCT book_id)) AS value
    FROM (SELECT source, user_id, book_id, avg(rating) AS mean FROM raw
          WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL)
    GROUP BY source
    UNION ALL SELECT source, 'imbalance', max(n) / sum(n)
    FROM (SELECT source, rating, count(*) AS n FROM raw WHERE rating IS NOT NULL GROUP BY ALL)
    GROUP BY source
    UNION ALL SELECT source, 'user_median', median(n)
    FROM (SELECT source, user_id, count(rating) AS n FROM raw WHERE user_id IS NOT NULL GROUP BY ALL)
    GROUP BY source
    UNION ALL SELECT source, 'book_median', median(n)
    FROM (SELECT source, book_id, count(rating) AS n FROM raw WHERE book_id IS NOT NULL GROUP BY ALL)
    GROUP BY source
),
rules AS (
    SELECT * FROM (VALUES ('ratings'), ('reviews')) s(source),
        (VALUES ('sparsity', 0.99::DOUBLE), ('imbalance', 0.5), ('user_median', 3), ('book_median', 3))
            r(check_name, threshold)
)
SELECT source, check_name, value, threshold,
       coalesce(if(check_name LIKE '%median', value < threshold, value > threshold), false) AS triggered
FROM rules LEFT JOIN measured USING (source, check_name)
