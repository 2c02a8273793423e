SELECT * FROM movie_links
WHERE movie_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY imdb_id NULLS LAST, tmdb_id NULLS LAST) = 1
