WITH years AS (
    SELECT genre, rating_year, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, avg(rating) AS mean_rating,
           count(*) FILTER (rating >= 4) / count(*) AS positive_share
    FROM clean_ratings JOIN movie_genres USING (movie_id)
    GROUP BY genre, rating_year
)
SELECT y.*, earlier.mean_rating AS previous_mean
FROM years y LEFT JOIN years earlier ON earlier.genre = y.genre AND earlier.rating_year = y.rating_year - 1
