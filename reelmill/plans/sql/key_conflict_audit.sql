WITH keys AS (
    SELECT 'ratings' AS table_name, movie_id, user_id, epoch_s, count(*) AS n_rows, count(DISTINCT rating) AS n_versions
    FROM valid_ratings
    GROUP BY movie_id, user_id, epoch_s
    UNION ALL
    SELECT 'movies', movie_id, NULL, NULL, count(*), count(DISTINCT [title, genres])
    FROM valid_movies
    GROUP BY movie_id
    UNION ALL
    SELECT 'movie_links', movie_id, NULL, NULL, count(*), count(DISTINCT [imdb_id, tmdb_id])
    FROM movie_links
    WHERE movie_id IS NOT NULL
    GROUP BY movie_id
)
SELECT * FROM keys WHERE n_versions > 1
