SELECT movie_id, title, genres, n_votes, mean_rating FROM titled_movies
