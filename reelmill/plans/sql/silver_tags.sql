SELECT user_id, movie_id, tag, epoch_s, tag_clean, tag_time, tag_year FROM clean_tags
