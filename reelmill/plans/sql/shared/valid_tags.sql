SELECT * FROM movie_tags
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND epoch_s IS NOT NULL AND trim(tag, ' ') <> ''
