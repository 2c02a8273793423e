SELECT movie_id, title, genres, n_votes, mean_rating FROM ranked_movies JOIN clean_movies USING (movie_id)
