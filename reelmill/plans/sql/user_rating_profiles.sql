SELECT user_id, count(*) AS n_ratings, count(DISTINCT movie_id) AS n_movies, count(DISTINCT rating_date) AS n_days,
       min(rating_date) AS first_date, max(rating_date) AS last_date, avg(rating) AS mean_rating,
       count(*) FILTER (rating >= 4) / count(*) AS positive_share, avg(movie_mean) AS crowd_mean
FROM (SELECT *, avg(rating) OVER (PARTITION BY movie_id) AS movie_mean FROM clean_ratings)
GROUP BY user_id
