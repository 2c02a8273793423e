SELECT * FROM delivered_ratings
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id, epoch_s ORDER BY delivery_no DESC, rating DESC) = 1
