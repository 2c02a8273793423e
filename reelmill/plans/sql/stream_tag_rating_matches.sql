SELECT user_id, movie_id, tag, t.epoch_s AS tag_epoch_s, r.epoch_s AS rating_epoch_s, tag_clean, rating
FROM clean_tags t JOIN clean_ratings r USING (user_id, movie_id)
WHERE abs(t.epoch_s - r.epoch_s) <= 3600
