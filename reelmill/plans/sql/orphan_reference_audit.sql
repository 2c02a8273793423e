WITH rated AS (SELECT movie_id, count(*) AS n FROM clean_ratings GROUP BY movie_id),
     tagged AS (SELECT movie_id, count(*) AS n FROM clean_tags GROUP BY movie_id),
     linked AS (SELECT movie_id, true AS present FROM clean_links),
     mentioned AS (
         SELECT movie_id, coalesce(rated.n, 0) AS n_ratings, coalesce(tagged.n, 0) AS n_tags,
                coalesce(present, false) AS has_link
         FROM rated FULL JOIN tagged USING (movie_id) FULL JOIN linked USING (movie_id)
     )
SELECT *, CASE WHEN movie_id IN (SELECT movie_id FROM movies) THEN 'dropped' ELSE 'absent' END AS cause
FROM mentioned
WHERE movie_id NOT IN (SELECT movie_id FROM clean_movies)
