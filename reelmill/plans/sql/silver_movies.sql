SELECT movie_id, title, genres FROM clean_movies
