SELECT user_id, movie_id, rating, last_s AS epoch_s, first_s AS first_epoch_s,
       CASE WHEN rating >= 4 THEN 'positive' ELSE 'other' END AS rating_category
FROM latest_ratings
