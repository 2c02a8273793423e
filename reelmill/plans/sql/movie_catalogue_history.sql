WITH winners AS (
    SELECT *
    FROM (SELECT *, 0 AS delivery_no FROM movies UNION ALL BY NAME SELECT * FROM movie_updates)
    WHERE movie_id IS NOT NULL AND title <> '' AND genres <> ''
    QUALIFY row_number() OVER (PARTITION BY movie_id, delivery_no ORDER BY title, genres) = 1
), versions AS (
    SELECT * FROM winners
    QUALIFY [title, genres] IS DISTINCT FROM lag([title, genres]) OVER (PARTITION BY movie_id ORDER BY delivery_no)
)
SELECT movie_id, (row_number() OVER in_order)::INTEGER AS version_no, title, genres,
       delivery_no AS from_delivery, lead(delivery_no) OVER in_order AS until_delivery
FROM versions
WINDOW in_order AS (PARTITION BY movie_id ORDER BY delivery_no)
