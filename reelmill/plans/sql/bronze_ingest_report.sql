WITH declared AS (
    SELECT 'movies' AS table_name, unnest(['movie_id', 'title', 'genres']) AS column_name
    UNION ALL SELECT 'ratings', unnest(['user_id', 'movie_id', 'rating', 'epoch_s'])
    UNION ALL SELECT 'movie_tags', unnest(['user_id', 'movie_id', 'tag', 'epoch_s'])
    UNION ALL SELECT 'movie_links', unnest(['movie_id', 'imdb_id', 'tmdb_id'])
), cells AS (
    SELECT 'movies' AS table_name, unnest(['movie_id', 'title', 'genres']) AS column_name,
           unnest([movie_id::VARCHAR, title, genres]) AS cell
    FROM movies
    UNION ALL
    SELECT 'ratings', unnest(['user_id', 'movie_id', 'rating', 'epoch_s']),
           unnest([user_id::VARCHAR, movie_id::VARCHAR, rating::VARCHAR, epoch_s::VARCHAR])
    FROM ratings
    UNION ALL
    SELECT 'movie_tags', unnest(['user_id', 'movie_id', 'tag', 'epoch_s']),
           unnest([user_id::VARCHAR, movie_id::VARCHAR, tag, epoch_s::VARCHAR])
    FROM movie_tags
    UNION ALL
    SELECT 'movie_links', unnest(['movie_id', 'imdb_id', 'tmdb_id']),
           unnest([movie_id::VARCHAR, imdb_id::VARCHAR, tmdb_id::VARCHAR])
    FROM movie_links
)
SELECT d.table_name, d.column_name,
       CASE WHEN d.column_name IN ('title', 'genres', 'tag') THEN 'string'
            WHEN d.column_name = 'rating' THEN 'double' ELSE 'bigint' END AS data_type,
       count(c.table_name) AS n_rows,
       count(c.table_name) - count(nullif(cell, '')) AS n_missing,
       CASE WHEN d.column_name IN ('title', 'genres', 'tag') THEN coalesce(sum(length(cell)), 0)::BIGINT END AS n_chars
FROM declared d LEFT JOIN cells c ON c.table_name = d.table_name AND c.column_name = d.column_name
GROUP BY d.table_name, d.column_name
