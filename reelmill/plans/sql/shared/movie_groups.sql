WITH RECURSIVE ties AS (
    SELECT a.movie_id, b.movie_id AS other FROM movie_links a JOIN movie_links b USING (imdb_id)
    UNION SELECT a.movie_id, b.movie_id FROM movie_links a JOIN movie_links b USING (tmdb_id)
), reached (movie_id, member) AS (
    SELECT movie_id, movie_id FROM clean_links
    UNION
    SELECT reached.movie_id, other FROM reached JOIN ties ON ties.movie_id = member WHERE other IS NOT NULL
)
SELECT movie_id, min(member) AS group_id, count(*) AS group_size FROM reached GROUP BY movie_id
