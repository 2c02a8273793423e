SELECT * FROM movies WHERE movie_id IS NOT NULL AND title <> '' AND genres <> ''
