SELECT user_id, movie_id, epoch_s, (row_number() OVER in_time - 1)::INTEGER AS revision_no, rating,
       lag(rating) OVER in_time AS previous_rating, epoch_s - lag(epoch_s) OVER in_time AS gap_s,
       lead(epoch_s) OVER in_time IS NULL AS is_current
FROM clean_ratings
WINDOW in_time AS (PARTITION BY user_id, movie_id ORDER BY epoch_s)
QUALIFY revision_no > 0
