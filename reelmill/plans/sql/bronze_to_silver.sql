WITH sizes (table_name, n_raw, n_valid, n_clean) AS (
    SELECT 'movies', (SELECT count(*) FROM movies), (SELECT count(*) FROM valid_movies), count(*) FROM clean_movies
    UNION ALL
    SELECT 'ratings', (SELECT count(*) FROM ratings), (SELECT count(*) FROM valid_ratings), count(*) FROM clean_ratings
    UNION ALL
    SELECT 'movie_tags', (SELECT count(*) FROM movie_tags), (SELECT count(*) FROM valid_tags), count(*) FROM clean_tags
    UNION ALL
    SELECT 'movie_links', count(*), count(movie_id), count(DISTINCT movie_id) FROM movie_links
)
SELECT table_name, n_raw AS rows_before, n_raw - n_valid AS rows_invalid, n_valid - n_clean AS rows_duplicate,
       n_clean AS rows_after
FROM sizes
