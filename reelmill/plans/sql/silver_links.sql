SELECT movie_id, imdb_id, tmdb_id FROM clean_links
