SELECT *
FROM (SELECT *, 0 AS delivery_no FROM movies UNION ALL BY NAME SELECT * FROM movie_updates)
WHERE movie_id IS NOT NULL AND title <> '' AND genres <> ''
QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY delivery_no DESC, title, genres) = 1
