SELECT user_id, movie_id, epoch_s, rating, rating_year, delivery_no FROM merged_ratings
