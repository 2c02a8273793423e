SELECT user_id, movie_id, epoch_s, max(rating) AS rating,
       DATE '1970-01-01' + CAST(floor(epoch_s / 86400) AS INTEGER) AS rating_date,
       CAST(year(rating_date) AS INTEGER) AS rating_year
FROM valid_ratings
GROUP BY user_id, movie_id, epoch_s
