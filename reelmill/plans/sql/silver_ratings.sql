SELECT user_id, movie_id, epoch_s, rating, rating_date, rating_year FROM clean_ratings
