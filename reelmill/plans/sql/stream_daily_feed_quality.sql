WITH judged AS (
    SELECT DATE '1970-01-01' + floor(epoch_s / 86400)::INTEGER AS rating_date, rating, title IS NOT NULL AS is_known,
           user_id IS NOT NULL AND movie_id IS NOT NULL AND epoch_s IS NOT NULL
               AND coalesce(rating BETWEEN 0.5 AND 5, false) AS is_valid
    FROM ratings LEFT JOIN clean_movies USING (movie_id)
)
SELECT rating_date, count(*) AS n_rows, count(*) FILTER (NOT is_valid) AS n_invalid,
       count(*) FILTER (is_valid AND NOT is_known) AS n_unknown_movie,
       count(*) FILTER (is_valid AND rating >= 4) AS n_positive, avg(rating) FILTER (is_valid) AS mean_rating
FROM judged
GROUP BY rating_date
