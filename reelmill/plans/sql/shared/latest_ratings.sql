SELECT user_id, movie_id, arg_max(rating, epoch_s) AS rating, max(epoch_s) AS last_s, min(epoch_s) AS first_s
FROM clean_ratings
GROUP BY user_id, movie_id
