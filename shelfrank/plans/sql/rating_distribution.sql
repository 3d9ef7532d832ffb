SELECT rating, count(*) AS rating_count, count(*) / sum(count(*)) OVER () AS share,
       row_number() OVER (ORDER BY count(*) DESC, rating) = 1 AS is_most_common,
       rating BETWEEN 1 AND 5 AS in_range
FROM ratings WHERE isfinite(rating) GROUP BY rating
