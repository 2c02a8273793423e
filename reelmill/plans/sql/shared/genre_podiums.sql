SELECT genre,
       row_number() OVER (PARTITION BY genre ORDER BY mean_rating DESC, n_votes DESC, movie_id)::INTEGER AS rank_no,
       movie_id, title, n_votes, mean_rating
FROM titled_movies JOIN movie_genres USING (movie_id)
QUALIFY rank_no <= 3
