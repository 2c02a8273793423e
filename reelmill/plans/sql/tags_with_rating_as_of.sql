SELECT t.user_id, t.movie_id, t.tag, t.epoch_s, t.tag_clean, r.rating, r.epoch_s AS rating_epoch_s
FROM clean_tags t
ASOF LEFT JOIN clean_ratings r ON r.user_id = t.user_id AND r.movie_id = t.movie_id AND r.epoch_s <= t.epoch_s
