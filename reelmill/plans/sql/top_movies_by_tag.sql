SELECT tag_clean,
       row_number() OVER (PARTITION BY tag_clean ORDER BY mean_rating DESC, n_votes DESC, movie_id)::INTEGER AS rank_no,
       movie_id, n_taggers, n_votes, mean_rating
FROM movie_taggers JOIN ranked_movies USING (movie_id)
QUALIFY rank_no <= 3
