SELECT rating_year, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies,
       avg(rating) AS mean_rating, min(rating_date) AS first_date, max(rating_date) AS last_date
FROM clean_ratings
GROUP BY rating_year
