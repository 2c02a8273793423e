SELECT movie_id, unnest(list_distinct(string_split(genres, '|'))) AS genre FROM clean_movies
