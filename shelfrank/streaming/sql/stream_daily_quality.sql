WITH dated AS (
    SELECT make_timestamp(epoch_us(coalesce(rated_at, received_at)))::DATE AS rating_day,
           if(user_id IS NOT NULL AND book_id IS NOT NULL AND rating BETWEEN 1 AND 5, rating, NULL) AS stars,
           epoch_us(received_at) - epoch_us(rated_at) > 86400000000 AS is_late
    FROM (SELECT DISTINCT * FROM rating_updates)
)
SELECT rating_day, count(*) AS update_count, count(*) - count(stars) AS invalid_count,
       count(*) FILTER (is_late) AS late_count, avg(stars) AS avg_rating,
       max(alike) / nullif(count(stars), 0) AS top_share, coalesce(top_share > 0.5, false) AS imbalanced
FROM (SELECT *, count(stars) OVER (PARTITION BY rating_day, stars) AS alike FROM dated)
GROUP BY rating_day
