SELECT * FROM valid_movies QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY title, genres) = 1
