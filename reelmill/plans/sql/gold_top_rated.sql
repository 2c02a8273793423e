SELECT movie_id, n_votes, mean_rating FROM ranked_movies
