SELECT movie_id, tag_clean, count(DISTINCT user_id) AS n_taggers FROM clean_tags GROUP BY movie_id, tag_clean
